"""Data-quality jobs over the labelled transaction table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import written_date
from ledgerlens.schema import KEY, LABEL

VALIDATION_CHECKS = [
    "null_transaction_id",
    "repeated_row",
    "conflicting_id",
    "null_label",
    "bad_timestamp",
    "odd_currency",
    "hour_out_of_range",
    "non_positive_amount",
]


def deduplicate(labelled: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal, text compares exactly."""
    return labelled.distinct()


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def validate(labelled: DataFrame) -> DataFrame:
    """One row per check with the number of failing rows (or ids)."""
    row_checks = labelled.agg(
        _count(F.col(KEY).isNull()).alias("null_transaction_id"),
        _count(F.col(LABEL).isNull()).alias("null_label"),
        _count(F.col("timestamp").isNotNull() & written_date(F.col("timestamp")).isNull()).alias("bad_timestamp"),
        _count(F.col("currency").isNotNull() & ~F.col("currency").rlike(r"^[A-Z]{3}\z")).alias("odd_currency"),
        _count((F.col("transaction_hour") < 0) | (F.col("transaction_hour") > 23)).alias("hour_out_of_range"),
        _count(F.col("amount") <= 0).alias("non_positive_amount"),
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_rows = labelled.groupBy(*labelled.columns).agg(F.count(F.lit(1)).alias("_copies"))
    conflicting = (
        distinct_rows.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") >= 2)
        .agg(F.count(F.lit(1)).alias("conflicting_id"))
    )
    repeated = distinct_rows.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeated_row"))
    values = {
        "null_transaction_id": row_checks.select("null_transaction_id").scalar(),
        "repeated_row": repeated.scalar(),
        "conflicting_id": conflicting.scalar(),
        "null_label": row_checks.select("null_label").scalar(),
        "bad_timestamp": row_checks.select("bad_timestamp").scalar(),
        "odd_currency": row_checks.select("odd_currency").scalar(),
        "hour_out_of_range": row_checks.select("hour_out_of_range").scalar(),
        "non_positive_amount": row_checks.select("non_positive_amount").scalar(),
    }
    spark = labelled.sparkSession
    checks = spark.createDataFrame([(c, i) for i, c in enumerate(VALIDATION_CHECKS)], "check string, _i int")
    return checks.select(
        "check",
        F.coalesce(
            *[F.when(F.col("check") == F.lit(c), values[c]) for c in VALIDATION_CHECKS]
        ).cast("bigint").alias("failing"),
    )
