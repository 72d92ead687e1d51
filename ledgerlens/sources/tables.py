"""Read the project's parquet tables by name from a folder.

Each table is read with ``spark.read.parquet`` so that Catalyst can push
filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base_dir>/<name>.parquet``), preparing the session for the job that asks."""
    return prepare(spark).read.parquet(table_path(base_dir, name))


def read_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_store")


def read_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_txns")


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_messages")


def read_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fraud_model")


def read_manual_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "manual_entries")


def read_trend_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trend_requests")
