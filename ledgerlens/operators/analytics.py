"""Analytic queries over the stored transaction table.

All counts are of the stored flag ``is_fraudulent`` (the model's decision),
never of the ground-truth label.  Groups are formed on values exactly as
stored: case, outer spaces and Unicode form all matter, and NULL forms a
group of its own.  Every aggregate here combines partially on the map side
before the shuffle, so a hot key (one customer or country holding a large
share of rows) reaches the reducers as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_bound, event_time, written_date
from ledgerlens.schema import BOOLEAN_FEATURES, CATEGORICAL_FEATURES, STORED_COLUMNS




def flag_col() -> Column:
    return F.col("is_fraudulent")


def is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def with_date(store: DataFrame) -> DataFrame:
    """Add ``date``, the calendar date written at the start of ``timestamp``."""
    return store.withColumn("date", written_date(F.col("timestamp")))


def list_transactions(store: DataFrame) -> DataFrame:
    """Every stored row with the 25 stored fields, unchanged."""
    return store.select(*STORED_COLUMNS)


def summary(store: DataFrame) -> DataFrame:
    """Rows, flagged rows, distinct customers and distinct countries.

    ``fraud_count`` is a conditional sum, so it is NULL on an empty table.
    """
    return store.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.when(is_true(flag_col()), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("fraud_count"),
        F.count_distinct(F.col("customer_id")).alias("unique_customers"),
        F.count_distinct(F.col("country")).alias("unique_countries"),
    )


def approx_summary(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``summary`` with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    return store.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.when(is_true(flag_col()), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("fraud_count"),
        F.approx_count_distinct(F.col("customer_id"), rsd).alias("unique_customers"),
        F.approx_count_distinct(F.col("country"), rsd).alias("unique_countries"),
    )


def rank_groups(groups: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position without ties to an aggregated, bounded result.

    Used on results with one row per country or per top-k entry, whose size
    is bounded by the domain and not by the data.
    """
    w = Window.orderBy(*order)
    return groups.withColumn(name, F.row_number().over(w).cast("int"))


def country_order() -> list[Column]:
    """Largest count first; ties by country in code-point order, NULL last."""
    return [F.col("fraud_count").desc(), F.col("country").asc_nulls_last()]


def fraud_count_by_country(store: DataFrame) -> DataFrame:
    """Flagged rows per country with their rank, in rank order."""
    counts = store.where(flag_col() == F.lit(True)).groupBy("country").agg(F.count(F.lit(1)).alias("fraud_count"))
    ranked = rank_groups(counts, country_order())
    return ranked.select("rank", "country", "fraud_count").orderBy("rank")


def fraud_rate_by_country(store: DataFrame) -> DataFrame:
    """Per country: all rows, flagged, unflagged, unknown flag, and flagged share."""
    agg = store.groupBy("country").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(flag_col() == F.lit(True)).alias("flagged"),
        count_where(flag_col() == F.lit(False)).alias("unflagged"),
        count_where(flag_col().isNull()).alias("unknown"),
    )
    decided = F.col("flagged") + F.col("unflagged")
    return agg.withColumn(
        "fraud_rate", F.when(decided > 0, F.col("flagged").cast("double") / decided.cast("double"))
    )


def period_filter(df: DataFrame, currency: str | None, start_date: str | None, end_date: str | None) -> DataFrame:
    """Rows of one currency whose written date lies in [start, end], both included.

    The currency matches exactly.  A missing or unparseable bound, a
    reversed range or a missing currency selects nothing.
    """
    start = date_bound(F.lit(start_date).cast("string"))
    end = date_bound(F.lit(end_date).cast("string"))
    dated = df if "date" in df.columns else with_date(df)
    if currency is None:
        return dated.where(F.lit(False))
    # Separate conditions so that the currency equality reaches the parquet scan.
    return dated.where(F.col("currency") == F.lit(currency)).where(F.col("date").between(start, end) & (start <= end))


def filter_by_flag(store: DataFrame, flag: bool) -> DataFrame:
    """Rows whose flag equals ``flag``; a NULL flag matches neither value."""
    return store.where(flag_col() == F.lit(flag))


def trend_rows(store: DataFrame, currency: str | None, start_date: str | None, end_date: str | None) -> DataFrame:
    """Row form of the amount trend: one row per qualifying row with a flag."""
    rows = period_filter(store, currency, start_date, end_date).where(flag_col().isNotNull())
    return rows.select("transaction_id", "date", "currency", "is_fraudulent", "amount")


def amount_trends(store: DataFrame, currency: str | None, start_date: str | None, end_date: str | None) -> DataFrame:
    """One row: the currency and the flagged and unflagged amounts, by transaction id.

    NULL amounts and repeats stay in the lists.  This form suits bounded
    periods; ``trend_rows`` is the scalable form of the same answer.
    """
    rows = trend_rows(store, currency, start_date, end_date)
    pair = F.struct(F.col("transaction_id"), F.col("amount"))

    def amounts(flag: bool) -> Column:
        collected = F.collect_list(F.when(flag_col() == F.lit(flag), pair))
        return F.transform(F.array_sort(collected), lambda s: s["amount"])

    return rows.agg(amounts(True).alias("fraud_trend"), amounts(False).alias("non_fraud_trend")).select(
        F.lit(currency).cast("string").alias("currency"), "fraud_trend", "non_fraud_trend"
    )


def trends_for_requests(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer many trend requests at once, in row form.

    Requests are joined to the store on currency with a date range
    condition.  The request table is broadcast when its checked size allows,
    so the store is scanned once without a shuffle.
    """
    req = requests.select(
        "request_id",
        F.col("currency").alias("req_currency"),
        date_bound(F.col("start_date")).alias("req_start"),
        date_bound(F.col("end_date")).alias("req_end"),
    ).where(
        F.col("req_currency").isNotNull()
        & F.col("req_start").isNotNull()
        & F.col("req_end").isNotNull()
        & (F.col("req_start") <= F.col("req_end"))
    )
    rows = with_date(store).where(flag_col().isNotNull() & F.col("currency").isNotNull() & F.col("date").isNotNull())
    joined = rows.join(
        req,
        (rows["currency"] == req["req_currency"])
        & (rows["date"] >= req["req_start"])
        & (rows["date"] <= req["req_end"]),
        "inner",
    )
    return joined.select("request_id", "transaction_id", "date", "is_fraudulent", "amount")


def daily_amounts(store: DataFrame) -> DataFrame:
    """Per written date, currency and flag: rows, amount total and largest amount."""
    dated = with_date(store).where(F.col("date").isNotNull() & F.col("currency").isNotNull())
    return dated.groupBy("date", "currency", "is_fraudulent").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount_total"),
        F.max("amount").alias("amount_max"),
    )


def fraud_by_channel_and_presence(store: DataFrame) -> DataFrame:
    """Per channel and card presence: rows, flagged, unflagged and flagged share.

    Card-not-present transactions on web and mobile channels are where card
    fraud concentrates; this is the table that shows it.  Values group
    exactly as stored; NULL is a group of its own.
    """
    agg = store.groupBy("channel", "card_present").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(flag_col() == F.lit(True)).alias("flagged"),
        count_where(flag_col() == F.lit(False)).alias("unflagged"),
    )
    decided = F.col("flagged") + F.col("unflagged")
    return agg.withColumn("fraud_rate", F.when(decided > 0, F.col("flagged").cast("double") / decided.cast("double")))


def flag_rate_by_hour(store: DataFrame) -> DataFrame:
    """Per stated transaction hour (0-23, NULL and out-of-range kept as given): rows and flagged share."""
    agg = store.groupBy("transaction_hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(flag_col() == F.lit(True)).alias("flagged"),
        count_where(flag_col() == F.lit(False)).alias("unflagged"),
    )
    decided = F.col("flagged") + F.col("unflagged")
    return agg.withColumn("fraud_rate", F.when(decided > 0, F.col("flagged").cast("double") / decided.cast("double")))


def shared_cards(store: DataFrame) -> DataFrame:
    """Cards used by more than one customer or from more than one device fingerprint.

    One card number behind several customers or devices is a common sign of
    a compromised card.  Per card: rows, distinct non-null customers and
    fingerprints, and flagged rows; only cards with two or more of either.
    """
    per_card = store.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("device_fingerprint").alias("fingerprints"),
        count_where(is_true(flag_col())).alias("flagged"),
    )
    return per_card.where((F.col("customers") > 1) | (F.col("fingerprints") > 1))


def fraud_by_merchant_category(store: DataFrame) -> DataFrame:
    """Per merchant category: rows, flagged, high-risk merchant, and both."""
    hr = F.col("high_risk_merchant")
    return store.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(is_true(flag_col())).alias("flagged"),
        count_where(is_true(hr)).alias("high_risk"),
        count_where(is_true(flag_col()) & is_true(hr)).alias("flagged_high_risk"),
    )


def fraud_counts_by_feature_value(store: DataFrame) -> DataFrame:
    """Rows and flagged rows for every value of every categorical and boolean feature.

    One scan: each row becomes one (feature, value) pair per feature and the
    pairs are counted with a single aggregate.
    """
    features = CATEGORICAL_FEATURES + BOOLEAN_FEATURES
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    )
    exploded = store.select(F.explode(pairs).alias("p"), flag_col()).select("p.feature", "p.value", "is_fraudulent")
    return exploded.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("transactions"), count_where(is_true(flag_col())).alias("flagged")
    )


def top_merchants_by_flagged(store: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most flagged rows (ties by merchant)."""
    counts = (
        store.where(is_true(flag_col()) & F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("flagged"))
    )
    order = [F.col("flagged").desc(), F.col("merchant").asc()]
    top = counts.orderBy(*order).limit(k)
    return rank_groups(top, order).select("rank", "merchant", "flagged")


def customer_summary(store: DataFrame) -> DataFrame:
    """Per customer: rows, flagged rows, distinct countries and cards, date span."""
    dated = with_date(store).where(F.col("customer_id").isNotNull())
    return dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(is_true(flag_col())).alias("flagged"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("card_number").alias("cards"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def customer_activity(store: DataFrame) -> DataFrame:
    """Per transaction: its customer's transactions, merchants and countries in the hour up to it.

    Bursts, and use in many places at once, stand out.  The hour includes both
    its ends and all transactions at the same instant.  Rows without a customer or a readable
    time are left out.

    An hour reaches back into one clock hour before its own, so each row is
    also handed to the next clock hour.  Customers are thereby split by hour, and one with
    a large share of all rows is spread over many tasks.
    """
    timed = store.select("transaction_id", "customer_id", event_time(F.col("timestamp")).alias("event_time"), "merchant", "country")
    timed = timed.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    micros = F.unix_micros("event_time")
    hour = F.floor(micros / F.lit(3_600_000_000)).cast("long")
    dealt = timed.withColumn("_micros", micros).withColumn("_own", hour).withColumn("_hour", F.explode(F.array(hour, hour + 1)))
    up_to_it = Window.partitionBy("customer_id", "_hour").orderBy("_micros").rangeBetween(-3_600_000_000, Window.currentRow)
    counted = dealt.select(
        "*",
        F.count(F.lit(1)).over(up_to_it).alias("transactions"),
        F.size(F.collect_set("merchant").over(up_to_it)).cast("long").alias("merchants"),
        F.size(F.collect_set("country").over(up_to_it)).cast("long").alias("countries"),
    )
    own = counted.where(F.col("_hour") == F.col("_own"))
    return own.select("transaction_id", "customer_id", "event_time", "transactions", "merchants", "countries")


def approx_amount_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amounts per currency and flag.

    ``percentile_approx`` keeps a mergeable summary per group, so the
    shuffle carries one summary per task and group, not the amounts.
    """
    rows = store.where(F.col("amount").isNotNull() & F.col("currency").isNotNull() & flag_col().isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("currency", "is_fraudulent").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "currency",
        "is_fraudulent",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_merchants_by_flagged(store: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all flagged rows with a merchant.

    Counts are exact: a grouped count combines map-side, so it costs one
    small shuffle of per-task partial counts and is never less accurate
    than a sketch.
    """
    flagged = store.where(is_true(flag_col()) & F.col("merchant").isNotNull())
    counts = flagged.groupBy("merchant").agg(F.count(F.lit(1)).alias("flagged_estimate"))
    # The total is a scalar subquery over the per-merchant counts.
    total = counts.agg(F.sum("flagged_estimate")).scalar()
    return counts.where(F.col("flagged_estimate") >= F.lit(share) * total).select("merchant", "flagged_estimate")


def approx_distinct_customers_by_country(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact row count and a HyperLogLog++ estimate of distinct customers."""
    rows = store.where(F.col("customer_id").isNotNull())
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
    )
