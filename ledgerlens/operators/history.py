"""What a customer had done before each transaction, as training input.

Only rows with a strictly earlier event time count as a row's past, so a
feature never holds anything that wasn't known when the payment was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import event_time
from ledgerlens.operators.quality import deduplicate
from ledgerlens.schema import KEY, LABEL
from ledgerlens.session import written

#: Each feature and the column whose values it looks for in the past.
NEW_VALUES = {"new_country": "country", "new_merchant": "merchant", "new_device": "device_fingerprint"}
_HOUR = 3_600_000_000


def _past_of_instants(rows: DataFrame) -> DataFrame:
    """For each customer and instant: the ids seen before it, and the instant before it.

    An id counts at the first instant it is seen.  Instants are ordered within
    an hour, and hours get what the ones before them add up to, so a
    customer with a large share of all rows is spread over many tasks.
    """
    firsts = rows.where(F.col(KEY).isNotNull()).groupBy("customer_id", KEY).agg(F.min("micros").alias("micros"))
    seen = firsts.select("customer_id", "micros", F.lit(1).alias("new_ids"))
    instants = (
        seen.unionAll(rows.select("customer_id", "micros", F.lit(0)))
        .groupBy("customer_id", "micros")
        .agg(F.sum("new_ids").alias("new_ids"))
        .withColumn("hour", F.floor(F.col("micros") / F.lit(_HOUR)))
        # Joining by hours would add this filter to one of the two uses below; with it in both, Spark finds the instants once.
        .where(F.col("hour").isNotNull())
    )
    hours = instants.groupBy("customer_id", "hour").agg(F.sum("new_ids").alias("ids"), F.max("micros").alias("latest"))
    earlier_hours = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before_hour = hours.select(
        "customer_id", "hour", F.sum("ids").over(earlier_hours).alias("ids_before"), F.max("latest").over(earlier_hours).alias("latest_before")
    )
    within = Window.partitionBy("customer_id", "hour").orderBy("micros")
    counted = instants.select(
        "customer_id", "hour", "micros",
        F.sum("new_ids").over(within.rowsBetween(Window.unboundedPreceding, -1)).alias("ids_within"),
        F.lag("micros").over(within).alias("previous"),
    )
    return counted.join(before_hour, ["customer_id", "hour"]).select(
        "customer_id",
        "micros",
        (F.coalesce("ids_before", F.lit(0)) + F.coalesce("ids_within", F.lit(0))).alias("earlier_transactions"),
        ((F.col("micros") - F.coalesce("previous", "latest_before")) / F.lit(1e6)).alias("seconds_since_previous"),
    )


def _told_apart(labelled: DataFrame) -> DataFrame:
    """The columns in use, and what else tells rows apart in as few bytes as possible.

    A SHA-256 digest stands for the other columns.  Floating-point ones stay as
    they are, since only Spark's grouping takes 0.0 and -0.0 for equal.
    """
    used = [KEY, "customer_id", "timestamp", LABEL, *NEW_VALUES.values()]
    used += [c for c, t in labelled.dtypes if t in ("double", "float") and c not in used]
    others = F.array(*[F.col(c).cast("string") for c in labelled.columns if c not in used])
    # Hexadecimal digits keep every byte of a text, and neither a comma nor NULL's dash is one.
    return labelled.select(*used, F.unhex(F.sha2(F.array_join(F.transform(others, F.hex), ",", "-"), 256)).alias("digest"))


def history_features(labelled: DataFrame) -> DataFrame:
    """Each distinct labelled row with a customer and an event time, and features of its customer's past.

    ``earlier_transactions`` counts distinct ids, ``seconds_since_previous`` is
    NULL without a past, and ``new_country``, ``new_merchant`` and
    ``new_device`` say that the row's value wasn't seen before (NULL for NULL).
    """
    timed = deduplicate(_told_apart(labelled)).withColumn("event_time", event_time(F.col("timestamp")))
    timed = timed.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    columns = [KEY, "customer_id", F.unix_micros("event_time").alias("micros"), LABEL, *NEW_VALUES.values()]
    rows = written(timed.select(*columns), "history")
    out = rows
    # A value leaves the rows once it is looked up, the longest first, so that later joins move less.
    for feature, column in reversed(NEW_VALUES.items()):
        # A value is new until the instant after its first one.
        first = rows.where(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.min("micros").alias("first"))
        out = out.join(first, ["customer_id", column], "left").withColumn(feature, F.col("micros") <= F.col("first")).drop("first", column)
    out = out.join(_past_of_instants(rows), ["customer_id", "micros"]).withColumn("event_time", F.timestamp_micros("micros"))
    return out.select(KEY, "customer_id", "event_time", LABEL, "earlier_transactions", "seconds_since_previous", *NEW_VALUES)
