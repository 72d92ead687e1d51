"""The transaction topic: publishing messages and reading them back.

A topic can be a Kafka topic (Spark's ``kafka`` source and sink, when the
connector is on the class path) or a folder of parquet files holding
topic-shaped rows (``partition``, ``offset``, ``timestamp``, ``value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import TOPIC_SCHEMA, drop_label

TOPIC = "transactions"


def encode_messages(labelled: DataFrame) -> DataFrame:
    """One JSON object per row, without the label; NULL columns are left out.

    Fails (raises) when the label column is absent, so a wrong input
    publishes nothing.
    """
    unlabelled = drop_label(labelled)
    return unlabelled.select(F.to_json(F.struct(*[F.col(c) for c in unlabelled.columns])).alias("value"))


def ordered_messages(labelled: DataFrame) -> DataFrame:
    """Topic-shaped messages of one partition, with offsets in ascending order of the rows' fields.

    Offsets rise but leave gaps, as each task numbers its own range of rows.
    """
    fields = drop_label(labelled).columns
    sent = encode_messages(labelled.orderBy(*fields))
    return sent.select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), "value"
    )


def publish(messages: DataFrame, kafka_options: dict[str, str] | None = None, folder: str | None = None) -> None:
    """Write encoded messages to a Kafka topic or, offline, to a text folder."""
    if kafka_options is not None:
        opts = {"topic": TOPIC, **kafka_options}
        messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(**opts).save()
    elif folder is not None:
        messages.write.mode("errorifexists").text(folder)
    else:
        raise ValueError("give kafka_options or folder")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Topic-shaped rows from a parquet folder or file."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of topic-shaped rows.

    From Kafka, ``value`` bytes are decoded as UTF-8 text; offline, parquet
    files landing in ``path`` are read in arrival order.
    """
    if kafka_options is not None:
        raw = spark.readStream.format("kafka").option("subscribe", TOPIC).options(**kafka_options).load()
        return raw.select(
            F.col("partition"), F.col("offset"), F.col("timestamp"), F.col("value").cast("string").alias("value")
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
