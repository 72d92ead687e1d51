"""Live monitors and landing jobs that run beside the scoring stream.

Monitors that count or keep every message take each one once, however late a
copy of it arrives (see ``delivery``).  Event-time windows use Spark's own
streaming operators and the file sink, with a watermark that bounds their state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import messages as M
from ledgerlens.functions.dates import event_time
from ledgerlens.operators import analytics as A
from ledgerlens.operators.scoring import LinearModel, flag_of, per_record_margin
from ledgerlens.operators.store import VersionedStore
from ledgerlens.sources.attempts import BatchResults
from ledgerlens.schema import KEY, LABEL
from ledgerlens.sources.topic import encode_messages
from ledgerlens.streaming.delivery import append_new, each_once, running_totals
from ledgerlens.streaming.sources import table_stream

def store_result_hook(
    store: VersionedStore, results: BatchResults, compute: Callable[[DataFrame], DataFrame]
) -> Callable[[int], None]:
    """After each scoring batch, recompute ``compute`` over the current store.

    Simple and exact, but each micro-batch scans the whole store; for a
    large store use the incremental counts in ``ledgerlens.streaming.incremental``,
    which touch only what changed.
    """

    def hook(batch_id: int) -> None:
        results.write(compute(store.current()), batch_id)

    return hook


def summary_hook(store: VersionedStore, results: BatchResults) -> Callable[[int], None]:
    return store_result_hook(store, results, A.summary)


def _scored_valid(topic: DataFrame, model: LinearModel) -> DataFrame:
    valid = M.decode_valid(M.classify(topic))
    return valid.withColumn("margin", per_record_margin(model)).withColumn("is_fraudulent", flag_of(F.col("margin")))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()


def reject_counts_stream(topic: DataFrame, results: BatchResults, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of distinct messages per reject reason (NULL for valid ones)."""

    def count(rows: DataFrame) -> DataFrame:
        return M.classify(rows).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))

    return each_once(topic, running_totals(results, count, ["reject_reason"]), checkpoint, trigger)


def flagged_per_arrival_hour_stream(
    topic: DataFrame, model: LinearModel, results: BatchResults, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Scored and flagged valid messages per one-hour arrival window; nothing is dropped as late."""

    def count(rows: DataFrame) -> DataFrame:
        windows = _scored_valid(rows, model).groupBy(F.window("message_time", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("scored"), F.count(F.when(F.col("is_fraudulent"), F.lit(1))).alias("flagged")
        )
        return windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "scored", "flagged")

    return each_once(topic, running_totals(results, count, ["window_start", "window_end"]), checkpoint, trigger)


def append_stream(
    frame: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, partition_by: list[str] | None = None
) -> StreamingQuery:
    """Append a stream to a parquet table through the exactly-once file sink."""
    writer = frame.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return (
        writer.option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def scored_log_stream(topic: DataFrame, model: LinearModel, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every scored valid message (position, id, margin, flag) to a log table."""
    append = append_new(path)

    def log(rows: DataFrame, batch_id: int) -> None:
        append(_scored_valid(rows, model).select("partition", "offset", KEY, "margin", "is_fraudulent"), batch_id)

    return each_once(topic, log, checkpoint, trigger)


def raw_landing_stream(topic: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy the topic into a raw table, each position once, before any parsing."""
    return each_once(topic.select("partition", "offset", "timestamp", "value"), append_new(path, ["partition"]), checkpoint, trigger)


def event_time_by_arrival() -> Column:
    """When a message's event took place; at its arrival, if it claims a later time.

    Otherwise one message dated far ahead would move the watermark there and
    close every hour before it.
    """
    stated = event_time(F.col("timestamp"))
    return F.when(stated.isNotNull(), F.least(stated, F.col("message_time")))


def event_hour_counts_stream(
    topic: DataFrame,
    model: LinearModel,
    path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Scored and flagged messages per one-hour event-time window.

    Each hour is closed once the watermark (latest event time seen minus
    ``lateness``) passes its end, and is then appended once; messages
    arriving after that are dropped.  Messages without a readable event
    time are not counted.
    """
    scored = _scored_valid(topic, model).withColumn("event_time", event_time_by_arrival())
    timed = scored.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    unique = timed.dropDuplicatesWithinWatermark(["partition", "offset"])
    windows = unique.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("scored"), F.count(F.when(F.col("is_fraudulent"), F.lit(1))).alias("flagged")
    )
    out = windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "scored", "flagged")
    return append_stream(out, path, checkpoint, trigger)


def customer_velocity_stream(
    topic: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Transactions and amount per customer and one-hour event-time window.

    Velocity rules look for bursts: many transactions, or a large amount,
    from one customer within an hour.  Each (customer, hour) is appended once
    the watermark passes the hour's end; messages arriving later than
    ``lateness`` behind the newest event time are dropped.  A customer with
    a large share of traffic is combined per task before the shuffle.
    """
    rows = M.decode_valid(M.classify(topic)).withColumn("event_time", event_time_by_arrival())
    timed = rows.where(F.col("event_time").isNotNull() & F.col("customer_id").isNotNull()).withWatermark(
        "event_time", lateness
    )
    unique = timed.dropDuplicatesWithinWatermark(["partition", "offset"])
    windows = unique.groupBy("customer_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount_total"),
        F.max("amount").alias("amount_max"),
    )
    out = windows.select(
        "customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "transactions", "amount_total", "amount_max",
    )
    return append_stream(out, path, checkpoint, trigger)


def publish_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish labelled files landing in a folder as JSON messages (label dropped).

    The landing files' schema is read first; without the label column the
    job fails before publishing anything.
    """
    schema = spark.read.parquet(landing).schema
    if LABEL not in schema.fieldNames():
        raise ValueError(f"landing files have no {LABEL!r} column; refusing to publish")
    messages = encode_messages(table_stream(spark, landing, schema))
    return (
        messages.writeStream.format("text")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
