"""Jobs over the transaction topic: landing, validation, decoding and reports.

Topic rows are shaped like Spark's Kafka source: ``partition``, ``offset``,
``timestamp`` (arrival) and ``value`` (the body as text).  A message
delivered twice appears twice with the same position; reports count each
position once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import messages as M
from ledgerlens.functions.dates import event_time, utc_date
from ledgerlens.operators.ordering import number_within_key
from ledgerlens.operators.scoring import LinearModel, flag_of, per_record_margin
from ledgerlens.operators.store import message_versions
from ledgerlens.schema import CATEGORICAL_FEATURES, KEY, NUMERIC_FEATURES, TRANSACTION_FIELDS

POSITION = ["partition", "offset"]
RAW_COLUMNS = ["partition", "offset", "timestamp", "value"]


def raw_messages(messages: DataFrame) -> DataFrame:
    """Each (partition, offset) once, body kept byte for byte."""
    return M.distinct_messages(messages.select(*RAW_COLUMNS))



def not_landed(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """The ``rows`` whose position isn't in ``landed``.

    Only landed rows inside the new ones' offset range can match, so the
    anti-join reads just those; parquet statistics act on that filter.
    """
    span = rows.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
    candidates = landed.select(*POSITION).where(F.col("offset").between(F.lit(span["lo"]), F.lit(span["hi"])))
    return rows.join(candidates, on=POSITION, how="left_anti").select(*rows.columns)


def land_raw(messages: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Messages not yet in ``landed`` (matched by position), each once."""
    fresh = raw_messages(messages)
    return fresh if landed is None else not_landed(fresh, landed)


def classified(messages: DataFrame) -> DataFrame:
    """Messages with ``reject_reason`` and the parsed body; copies are not yet removed.

    Copies of a position are identical, so they classify and decode alike;
    deduplicating after the projection shuffles a few columns instead of
    whole message bodies.
    """
    return M.classify(messages)


def reject_reasons(messages: DataFrame) -> DataFrame:
    """partition, offset, reject_reason (NULL when valid) for every distinct message."""
    return M.distinct_messages(classified(messages).select("partition", "offset", "reject_reason"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with their raw body and reason, each position once."""
    rejected = (
        classified(messages)
        .where(F.col("reject_reason").isNotNull())
        .select("partition", "offset", "timestamp", "value", "reject_reason")
    )
    return M.distinct_messages(rejected)


def decoded(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed rows of the valid messages with their topic position.

    With ``distinct`` off, redelivered copies stay in: applying versions to
    the store ignores them (a copy is the same version), which saves a
    shuffle of the whole topic.
    """
    rows = M.decode_valid(classified(messages))
    return M.distinct_messages(rows) if distinct else rows


def outcomes(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Every message once through the parser: its outcome and what each outcome needs.

    Valid messages carry their decoded fields and per-record flag; rejected
    ones their raw body and reason.  Arrival time is ``message_time`` (the
    transaction's own ``timestamp`` text is one of the decoded fields).  Writing this partitioned by ``outcome``
    lets the quarantine and the upsert each read only their part, so the
    topic is parsed once.
    """
    rows = classified(messages)
    valid = F.col("reject_reason").isNull()
    fields = M.decoded_fields()
    flagged = score_messages(
        rows.select("partition", "offset", F.col("timestamp").alias("message_time"), "value", "reject_reason", *fields),
        model,
    )
    return flagged.select(
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
        "partition",
        "offset",
        F.when(~valid, F.col("value")).alias("value"),
        "reject_reason",
        "message_time",
        *[F.col(name) for name, _ in TRANSACTION_FIELDS],
        F.when(valid, F.col("margin")).alias("margin"),
        F.when(valid, F.col("is_fraudulent")).alias("is_fraudulent"),
    )


def reject_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per reject reason; valid messages form the NULL group."""
    return reject_reasons(messages).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))


def redelivered(messages: DataFrame) -> DataFrame:
    """Positions delivered more than once, with the number of deliveries."""
    counts = messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.where(F.col("deliveries") > 1)


def late_report(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day: valid messages, timed ones, late and early ones, worst delay."""
    rows = decoded(messages).select(
        utc_date(F.col("message_time")).alias("arrival_date"),
        F.col("message_time"),
        event_time(F.col("timestamp")).alias("event_time"),
    )
    delay = (F.unix_micros(F.col("message_time")) - F.unix_micros(F.col("event_time"))).cast("double") / F.lit(1e6)
    rows = rows.withColumn("delay", delay)
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col("event_time")).alias("timed"),
        F.count(F.when(F.col("delay") > 3600, F.lit(1))).alias("late_over_hour"),
        F.count(F.when(F.col("delay") < 0, F.lit(1))).alias("negative_delay"),
        F.max("delay").alias("max_delay_seconds"),
    )


def _order_key() -> F.Column:
    return F.struct(F.col("message_time"), F.col("partition"), F.col("offset"))


def latest_per_transaction(messages: DataFrame) -> DataFrame:
    """Per transaction id: position and time of its latest valid message, and its count."""
    rows = decoded(messages).select(KEY, "partition", "offset", "message_time")
    agg = rows.groupBy(KEY).agg(
        F.max_by(F.struct("partition", "offset", "message_time"), _order_key()).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(KEY, "_last.partition", "_last.offset", "_last.message_time", "versions")


def version_history(messages: DataFrame) -> DataFrame:
    """Every valid message numbered within its transaction id in apply order."""
    rows = decoded(messages).select(KEY, "partition", "offset", "message_time", "amount")
    numbered = number_within_key(rows, KEY, "message_time", ["partition", "offset"])
    return numbered.select(
        KEY,
        "partition",
        "offset",
        "message_time",
        "amount",
        F.col("seq").alias("version"),
        (F.col("seq") == F.col("seq_total")).alias("is_latest"),
    )


def score_messages(decoded_rows: DataFrame, model: LinearModel) -> DataFrame:
    """Add margin and is_fraudulent in per-record mode to decoded message rows."""
    margin = per_record_margin(model)
    return decoded_rows.withColumn("margin", margin).withColumn("is_fraudulent", flag_of(F.col("margin")))


def scored_message_log(messages: DataFrame, model: LinearModel) -> DataFrame:
    """partition, offset, transaction_id, margin, is_fraudulent per valid message."""
    return score_messages(decoded(messages), model).select("partition", "offset", KEY, "margin", "is_fraudulent")


def scored_versions(messages: DataFrame, flag: F.Column | None = None, model: LinearModel | None = None) -> DataFrame:
    """Valid messages as store versions flagged by ``model`` (per-record) or by ``flag``."""
    rows = decoded(messages, distinct=False)
    if flag is None:
        rows = score_messages(rows, model)
    else:
        rows = rows.withColumn("is_fraudulent", flag)
    return message_versions(rows)


def repaired_versions(rejected: DataFrame, model: LinearModel) -> DataFrame:
    """Rejected messages that can be repaired, as store versions flagged by ``model`` (per-record)."""
    rows = score_messages(M.decode_repaired(classified(rejected.select(*RAW_COLUMNS))), model)
    return message_versions(rows, F.col("text"))


def upsert_changes(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Per transaction id with valid messages: inserted or replaced, and versions applied."""
    per_id = decoded(messages).groupBy(KEY).agg(F.count(F.lit(1)).alias("versions_applied"))
    stored = store.select(KEY).withColumn("_stored", F.lit(True))
    joined = per_id.join(stored, on=KEY, how="left")
    return joined.select(
        KEY,
        F.when(F.col("_stored"), F.lit("replaced")).otherwise(F.lit("inserted")).alias("action"),
        "versions_applied",
    )


def delivery_status(labelled: DataFrame, messages: DataFrame) -> DataFrame:
    """Per labelled transaction id: its messages, the rejected ones, and whether its values arrived.

    ``missing`` has no message, ``rejected`` only rejected ones.  Otherwise the
    latest valid message is ``delivered`` when its fields equal those of a
    labelled row with that id, else ``changed``.  NULL and empty text count as
    equal.  Digests of the fields are compared, so whole rows aren't shuffled.
    """
    named = F.coalesce(~F.col("reject_reason").isin(M.MALFORMED_JSON, M.MISSING_ID), F.lit(True))
    rows = classified(messages).where(named).select(
        *POSITION, F.col("timestamp").alias("message_time"), F.col("reject_reason").isNull().alias("valid"), *M.decoded_fields()
    )
    sent = M.distinct_messages(rows.select(KEY, *POSITION, "message_time", "valid", _fields_digest().alias("sent")))
    per_id = sent.groupBy(KEY).agg(
        F.count("*").alias("messages"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
        F.max_by("sent", F.when(F.col("valid"), _order_key())).alias("sent"),
    )
    known = labelled.where(F.col(KEY) != "").select(KEY, _fields_digest().alias("filed"))
    compared = known.join(per_id, KEY, "left").groupBy(KEY).agg(
        F.coalesce(F.max("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.max("rejected"), F.lit(0)).alias("rejected"),
        F.max(F.col("filed") == F.col("sent")).alias("same"),
    )
    status = (
        F.when(F.col("messages") == 0, "missing")
        .when(F.col("messages") == F.col("rejected"), "rejected")
        .when(F.col("same"), "delivered")
        .otherwise("changed")
    )
    return compared.select(KEY, "messages", "rejected", status.alias("status"))


def _fields_digest() -> F.Column:
    """A digest that is equal for equal transaction fields."""
    # Adding 0.0 turns -0.0 into 0.0; NULL fields are left out of the JSON text.
    value = {"string": lambda c: F.nullif(c, F.lit("")), "double": lambda c: c + F.lit(0.0)}
    fields = [value.get(t, lambda c: c)(F.col(name)).alias(name) for name, t in TRANSACTION_FIELDS]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def feature_drift(messages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Numeric means on both sides and the share of unseen categorical values on the topic.

    Unseen values are found with one anti-join of (feature, value) pairs
    against the labelled vocabulary, which grows with distinct values only.
    """
    msgs = decoded(messages)
    num_l = labelled.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in NUMERIC_FEATURES]).first()
    num_s = msgs.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in NUMERIC_FEATURES]).first()

    def pairs(df: DataFrame) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in CATEGORICAL_FEATURES])
        return df.select(F.explode(arr).alias("p")).select("p.feature", "p.value").where(F.col("value").isNotNull())

    seen = pairs(labelled).distinct().withColumn("_seen", F.lit(True))
    # Count each distinct topic value once before the join: the join then
    # sees one row per distinct value, not one per message.
    stream_values = pairs(msgs).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    marked = stream_values.join(seen, on=["feature", "value"], how="left")
    shares = marked.groupBy("feature").agg(
        (
            F.sum(F.when(F.col("_seen").isNull(), F.col("_n")).otherwise(F.lit(0))).cast("double")
            / F.sum("_n").cast("double")
        ).alias("unseen_share")
    )
    spark = messages.sparkSession
    numeric = spark.createDataFrame(
        [(f, num_l[f], num_s[f], None) for f in NUMERIC_FEATURES],
        "feature string, labelled_mean double, stream_mean double, unseen_share double",
    )
    cats = spark.createDataFrame([(f,) for f in CATEGORICAL_FEATURES], "feature string")
    categorical = cats.join(shares, on="feature", how="left").select(
        "feature",
        F.lit(None).cast("double").alias("labelled_mean"),
        F.lit(None).cast("double").alias("stream_mean"),
        "unseen_share",
    )
    return numeric.unionByName(categorical)
