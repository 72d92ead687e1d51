"""Running totals over a globally ordered frame without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  ``running_totals`` instead range-partitions the rows, sums each
partition (one small row per partition), turns those sums into partition
offsets, and finishes with a window per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_pid"


def running_totals(df: DataFrame, order: list[Column], order_names: list[str], value_cols: list[str]) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows up to and including this one.

    ``order`` must be a strict total order over the rows (no two rows equal
    on it).  The range-partitioned frame is checkpointed so that partition
    ids are fixed between the offset and window steps.
    """
    tagged = df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    per_part = tagged.groupBy(_PID).agg(*[F.sum(c).alias(f"_p_{c}") for c in value_cols])
    # One row per partition: a bounded frame, so a global window is fine here.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PID, *[F.coalesce(F.sum(f"_p_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select(*df.columns, _PID, *[F.sum(c).over(within).alias(f"_l_{c}") for c in value_cols])
    joined = local.join(F.broadcast(offsets), on=_PID, how="inner")
    return joined.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in value_cols])


def number_within_key(df: DataFrame, key: str, time_col: str, tiebreak: list[str]) -> DataFrame:
    """Add ``seq`` (1-based, in (time, tiebreak) order within ``key``) and ``seq_total``.

    A plain window partitioned by ``key`` puts all rows of a key in one task.
    Here rows are numbered within (key, second of ``time_col``) groups, and
    each group's offset comes from a small table of per-(key, second)
    counts, whose window holds at most one row per second of the key's time
    span.  A key holding a large share of the data is therefore spread over
    many tasks.  The numbering window and the offset join share their hash
    partitioning on (key, second), so the rows are shuffled once.
    """
    second = F.floor(F.unix_micros(F.col(time_col)) / F.lit(1_000_000))
    rows = df.withColumn("_sec", second)
    counts = rows.groupBy(key, "_sec").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(key).orderBy("_sec")
    offsets = counts.select(
        key,
        "_sec",
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(key)).alias("seq_total"),
    )
    within = Window.partitionBy(key, "_sec").orderBy(F.col(time_col), *[F.col(c) for c in tiebreak])
    numbered = rows.withColumn("_rn", F.row_number().over(within))
    joined = numbered.join(offsets, on=[key, "_sec"], how="inner")
    return joined.withColumn("seq", (F.col("_off") + F.col("_rn")).cast("int")).drop("_sec", "_rn", "_off")
