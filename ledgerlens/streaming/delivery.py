"""Taking each message of a topic once, however often and late it is delivered.

A topic numbers the messages of each partition without long gaps.  So the
positions that a stream has taken are kept as ranges, which merge as they
touch: a few rows for each partition, however long the topic runs.  They are
written after every micro-batch, beside the stream's checkpoint.  A batch that
runs again after a crash starts from the ranges before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.topic import POSITION, not_landed
from ledgerlens.sources.attempts import BatchResults, exists

#: Offsets merged by one task at first, so that a busy partition is spread over tasks.
OFFSETS_TOGETHER = 1_000_000


def merged_ranges(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges of offsets (``first``, ``last``) of each ``partition``, with those that touch made one."""
    keys = ["partition", *within]
    before = F.max("last").over(Window.partitionBy(*keys).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("apart", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    number = F.sum("apart").over(Window.partitionBy(*keys).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0))
    merged = apart.withColumn("number", number).groupBy(*keys, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.select("partition", "first", "last")


class SeenPositions:
    """The positions that the micro-batches of one stream have taken."""

    def __init__(self, spark: SparkSession, root: str):
        self.ranges = BatchResults(spark, root)

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The ``rows`` of a batch at positions that no earlier batch took, each position once."""
        once, seen = rows.dropDuplicates(POSITION), self.ranges.before(batch_id)
        if seen is None:
            return once
        held = seen.withColumnRenamed("partition", "held_partition")
        inside = (once["partition"] == held["held_partition"]) & once["offset"].between(held["first"], held["last"])
        return once.join(held, inside, "left_anti")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Note that a batch has taken ``rows``."""
        new = rows.select("partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
        new = merged_ranges(new.withColumn("block", F.expr(f"first div {OFFSETS_TOGETHER}")), "block")
        seen = self.ranges.before(batch_id)
        self.ranges.write(merged_ranges(new if seen is None else seen.unionByName(new)), batch_id)


def each_once(
    topic: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run ``work`` on the messages of each micro-batch that weren't taken before.

    ``work`` may run more than once for a batch, always on the same messages,
    and must then leave the same result.
    """
    seen = SeenPositions(topic.sparkSession, f"{checkpoint}-positions")

    def take(batch: DataFrame, batch_id: int) -> None:
        work(seen.unseen(batch, batch_id), batch_id)
        seen.add(batch, batch_id)

    writer = topic.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def append_new(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """Work for ``each_once`` that appends rows with a position to a Parquet table.

    Rows that an interrupted run of the same batch left there aren't added again.
    """

    def append(rows: DataFrame, batch_id: int) -> None:
        if exists(rows.sparkSession, path):
            rows = not_landed(rows, rows.sparkSession.read.schema(rows.schema).parquet(path))
        rows.write.mode("append").partitionBy(*partition_by or []).parquet(path)

    return append


def running_totals(results: BatchResults, count: Callable[[DataFrame], DataFrame], keys: list[str]) -> Callable[[DataFrame, int], None]:
    """Work for ``each_once`` that adds what ``count`` finds in each batch, by ``keys``, to the totals before it."""

    def add(rows: DataFrame, batch_id: int) -> None:
        found, before = count(rows), results.before(batch_id)
        both = found if before is None else found.unionByName(before)
        totals = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in found.columns if c not in keys])
        results.write(totals, batch_id)

    return add
