"""Jobs over labelled transactions: quality checks, deduplication and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as Q
from ledgerlens.operators.history import history_features
from ledgerlens.schema import drop_label
from ledgerlens.session import prepare, work_dir
from ledgerlens.sources.tables import read_labelled
from ledgerlens.sources.topic import encode_messages, publish


def drop_fraud_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transactions without the ground-truth label; fails if it is absent."""
    return drop_label(read_labelled(spark, base_dir))


def deduplicate_labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct labelled row once; rows differing in any column are all kept."""
    return Q.deduplicate(read_labelled(spark, base_dir))


DEDUPLICATE_LABELLED_ROWS_SQL = "SELECT DISTINCT * FROM labelled_txns"


def validate_labelled_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight data-quality checks over the labelled table with their failing counts."""
    return Q.validate(read_labelled(spark, base_dir))


def publish_labelled_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish labelled rows as topic messages, one JSON object each without the label; return what was published."""
    folder = work_dir(prepare(spark), "published")
    publish(encode_messages(read_labelled(spark, base_dir)), folder=folder)
    return spark.read.text(folder)


def build_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each labelled transaction's customer had done strictly before it, as training input."""
    return history_features(read_labelled(spark, base_dir))
