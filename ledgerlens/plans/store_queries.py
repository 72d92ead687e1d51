"""Analytic jobs over the stored transaction table (``txn_store``)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import analytics as A
from ledgerlens.operators.cases import fraud_cases
from ledgerlens.operators.masking import masked
from ledgerlens.operators.store import write_date_partitioned
from ledgerlens.plans.sql_snippets import written_date_sql
from ledgerlens.schema import STORED_COLUMNS
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_store, read_trend_requests

TREND_CURRENCY, TREND_START, TREND_END = "USD", "2025-03-03", "2025-03-09"
PERIOD_CURRENCY, PERIOD_START, PERIOD_END = "EUR", "2025-04-01", "2025-04-30"
FILTER_FLAG = False

_DATE = written_date_sql("timestamp")


def list_stored_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored transaction with its 25 fields, unfiltered."""
    return A.list_transactions(read_store(spark, base_dir))


LIST_STORED_TRANSACTIONS_SQL = f"SELECT {', '.join(STORED_COLUMNS)} FROM txn_store"


def transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, flagged rows, distinct customers and distinct countries of the store."""
    return A.summary(read_store(spark, base_dir))


TRANSACTION_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(CASE WHEN is_fraudulent THEN 1 ELSE 0 END) AS BIGINT) AS fraud_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT country) AS BIGINT) AS unique_countries
FROM txn_store
"""


def fraud_count_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged stored transactions per country, ranked largest first."""
    return A.fraud_count_by_country(read_store(spark, base_dir))


FRAUD_COUNT_BY_COUNTRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
       country, fraud_count
FROM (SELECT country, CAST(count(*) AS BIGINT) AS fraud_count FROM txn_store
      WHERE is_fraudulent GROUP BY country)
"""


def fraud_rate_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: rows by flag value and the flagged share."""
    return A.fraud_rate_by_country(read_store(spark, base_dir))


FRAUD_RATE_BY_COUNTRY_SQL = """
SELECT country, transactions, flagged, unflagged, unknown,
       CASE WHEN flagged + unflagged > 0 THEN flagged::DOUBLE / (flagged + unflagged) END AS fraud_rate
FROM (SELECT country, CAST(count(*) AS BIGINT) AS transactions,
             CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS flagged,
             CAST(count(*) FILTER (WHERE NOT is_fraudulent) AS BIGINT) AS unflagged,
             CAST(count(*) FILTER (WHERE is_fraudulent IS NULL) AS BIGINT) AS unknown
      FROM txn_store GROUP BY country)
"""


def derive_transaction_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored transaction with the calendar date written in its timestamp."""
    return A.with_date(read_store(spark, base_dir)).select("transaction_id", "timestamp", "date")


DERIVE_TRANSACTION_DATE_SQL = f"SELECT transaction_id, timestamp, {_DATE} AS date FROM txn_store"


def filter_by_fraud_flag(spark: SparkSession, base_dir: str, flag: bool = FILTER_FLAG) -> DataFrame:
    """Stored transactions whose flag equals ``flag`` (NULL matches neither)."""
    return A.filter_by_flag(read_store(spark, base_dir), flag).select("transaction_id", "is_fraudulent")


FILTER_BY_FRAUD_FLAG_SQL = "SELECT transaction_id, is_fraudulent FROM txn_store WHERE is_fraudulent = false"


def filter_period_and_currency(
    spark: SparkSession,
    base_dir: str,
    currency: str = PERIOD_CURRENCY,
    start_date: str = PERIOD_START,
    end_date: str = PERIOD_END,
) -> DataFrame:
    """Stored transactions of one currency written within an inclusive date range."""
    rows = A.period_filter(read_store(spark, base_dir), currency, start_date, end_date)
    return rows.select("transaction_id", "date", "currency", "amount", "is_fraudulent")


FILTER_PERIOD_AND_CURRENCY_SQL = f"""
SELECT transaction_id, date, currency, amount, is_fraudulent
FROM (SELECT *, {_DATE} AS date FROM txn_store)
WHERE currency = 'EUR' AND date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
"""


def fraud_amount_trends(
    spark: SparkSession,
    base_dir: str,
    currency: str = TREND_CURRENCY,
    start_date: str = TREND_START,
    end_date: str = TREND_END,
) -> DataFrame:
    """Flagged and unflagged amounts of one currency and period, by transaction id."""
    return A.amount_trends(read_store(spark, base_dir), currency, start_date, end_date)


FRAUD_AMOUNT_TRENDS_SQL = f"""
SELECT 'USD' AS currency,
       coalesce(list(amount ORDER BY transaction_id) FILTER (WHERE is_fraudulent), []) AS fraud_trend,
       coalesce(list(amount ORDER BY transaction_id) FILTER (WHERE NOT is_fraudulent), []) AS non_fraud_trend
FROM (SELECT *, {_DATE} AS date FROM txn_store)
WHERE currency = 'USD' AND date BETWEEN DATE '2025-03-03' AND DATE '2025-03-09'
"""


def fraud_trend_rows(
    spark: SparkSession,
    base_dir: str,
    currency: str = TREND_CURRENCY,
    start_date: str = TREND_START,
    end_date: str = TREND_END,
) -> DataFrame:
    """Row form of the amount trend: one row per qualifying flagged/unflagged transaction."""
    return A.trend_rows(read_store(spark, base_dir), currency, start_date, end_date)


FRAUD_TREND_ROWS_SQL = f"""
SELECT transaction_id, date, currency, is_fraudulent, amount
FROM (SELECT *, {_DATE} AS date FROM txn_store)
WHERE currency = 'USD' AND date BETWEEN DATE '2025-03-03' AND DATE '2025-03-09' AND is_fraudulent IS NOT NULL
"""


def fraud_trends_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trend request answered in row form, in one join."""
    return A.trends_for_requests(read_store(spark, base_dir), read_trend_requests(spark, base_dir))


FRAUD_TRENDS_FOR_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, currency, {written_date_sql('start_date')} AS s, {written_date_sql('end_date')} AS e
  FROM trend_requests),
t AS (SELECT *, {_DATE} AS date FROM txn_store WHERE is_fraudulent IS NOT NULL)
SELECT r.request_id, t.transaction_id, t.date, t.is_fraudulent, t.amount
FROM r JOIN t ON t.currency = r.currency AND t.date BETWEEN r.s AND r.e
WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.s <= r.e
"""


def daily_amounts_by_currency_and_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts and amounts per currency and flag value."""
    return A.daily_amounts(read_store(spark, base_dir))


DAILY_AMOUNTS_BY_CURRENCY_AND_FLAG_SQL = f"""
SELECT date, currency, is_fraudulent, CAST(count(*) AS BIGINT) AS transactions,
       sum(amount) AS amount_total, max(amount) AS amount_max
FROM (SELECT *, {_DATE} AS date FROM txn_store)
WHERE date IS NOT NULL AND currency IS NOT NULL
GROUP BY date, currency, is_fraudulent
"""


def fraud_by_channel_and_card_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and card presence: rows, flagged, unflagged and flagged share."""
    return A.fraud_by_channel_and_presence(read_store(spark, base_dir))


FRAUD_BY_CHANNEL_AND_CARD_PRESENCE_SQL = """
SELECT channel, card_present, transactions, flagged, unflagged,
       CASE WHEN flagged + unflagged > 0 THEN flagged::DOUBLE / (flagged + unflagged) END AS fraud_rate
FROM (SELECT channel, card_present, CAST(count(*) AS BIGINT) AS transactions,
             CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS flagged,
             CAST(count(*) FILTER (WHERE NOT is_fraudulent) AS BIGINT) AS unflagged
      FROM txn_store GROUP BY channel, card_present)
"""


def flag_rate_by_transaction_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stated transaction hour: rows, flagged, unflagged and flagged share."""
    return A.flag_rate_by_hour(read_store(spark, base_dir))


FLAG_RATE_BY_TRANSACTION_HOUR_SQL = """
SELECT transaction_hour, transactions, flagged, unflagged,
       CASE WHEN flagged + unflagged > 0 THEN flagged::DOUBLE / (flagged + unflagged) END AS fraud_rate
FROM (SELECT transaction_hour, CAST(count(*) AS BIGINT) AS transactions,
             CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS flagged,
             CAST(count(*) FILTER (WHERE NOT is_fraudulent) AS BIGINT) AS unflagged
      FROM txn_store GROUP BY transaction_hour)
"""


def shared_card_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards seen with more than one customer or device fingerprint."""
    return A.shared_cards(read_store(spark, base_dir))


SHARED_CARD_REPORT_SQL = """
SELECT * FROM (
  SELECT card_number, CAST(count(*) AS BIGINT) AS transactions,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
         CAST(count(DISTINCT device_fingerprint) AS BIGINT) AS fingerprints,
         CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS flagged
  FROM txn_store WHERE card_number IS NOT NULL GROUP BY card_number)
WHERE customers > 1 OR fingerprints > 1
"""


def fraud_by_merchant_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant category: rows, flagged, high-risk-merchant and both."""
    return A.fraud_by_merchant_category(read_store(spark, base_dir))


FRAUD_BY_MERCHANT_CATEGORY_SQL = """
SELECT merchant_category, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE high_risk_merchant) AS BIGINT) AS high_risk,
       CAST(count(*) FILTER (WHERE is_fraudulent AND high_risk_merchant) AS BIGINT) AS flagged_high_risk
FROM txn_store GROUP BY merchant_category
"""


def fraud_counts_by_feature_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and flagged rows for every value of every categorical and boolean feature."""
    return A.fraud_counts_by_feature_value(read_store(spark, base_dir))


_FEATURE_VALUE_PARTS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value, is_fraudulent FROM txn_store"
    for f in [
        "merchant_category", "merchant_type", "currency", "country", "city", "city_size",
        "card_type", "device", "channel", "card_present", "high_risk_merchant", "weekend_transaction",
    ]
)
FRAUD_COUNTS_BY_FEATURE_VALUE_SQL = f"""
SELECT feature, value, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS flagged
FROM ({_FEATURE_VALUE_PARTS}) GROUP BY feature, value
"""


def top_merchants_by_flagged_count(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The twenty merchants with the most flagged stored transactions."""
    return A.top_merchants_by_flagged(read_store(spark, base_dir), k)


TOP_MERCHANTS_BY_FLAGGED_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, merchant) AS INTEGER) AS rank, merchant, flagged
FROM (SELECT merchant, CAST(count(*) AS BIGINT) AS flagged FROM txn_store
      WHERE is_fraudulent AND merchant IS NOT NULL GROUP BY merchant)
ORDER BY flagged DESC, merchant LIMIT 20
"""


def customer_fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: activity, flagged rows, distinct countries and cards, date span."""
    return A.customer_summary(read_store(spark, base_dir))


CUSTOMER_FRAUD_SUMMARY_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS flagged,
       CAST(count(DISTINCT country) AS BIGINT) AS countries,
       CAST(count(DISTINCT card_number) AS BIGINT) AS cards,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, {_DATE} AS date FROM txn_store WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""


def customer_activity_last_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction: how active its customer was in the hour up to it, to spot bursts."""
    return A.customer_activity(read_store(spark, base_dir))


def approx_transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overall summary with HyperLogLog++ distinct counts."""
    return A.approx_summary(read_store(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per currency and flag."""
    return A.approx_amount_quantiles(read_store(spark, base_dir))


def approx_heavy_merchants_by_flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants holding at least one percent of flagged stored transactions."""
    return A.heavy_merchants_by_flagged(read_store(spark, base_dir))


def approx_distinct_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: rows and an estimate of distinct customers."""
    return A.approx_distinct_customers_by_country(read_store(spark, base_dir))


def date_partitioned_store_snapshot(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the store as a new date-partitioned snapshot and read it back."""
    path = path or work_dir(spark, "store_by_date")
    write_date_partitioned(read_store(spark, base_dir), path)
    return spark.read.parquet(path).select(*STORED_COLUMNS, F.col("date").cast("date").alias("date"))


DATE_PARTITIONED_STORE_SNAPSHOT_SQL = f"SELECT *, {_DATE} AS date FROM txn_store"


def group_fraud_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged stored transactions grouped into cases by shared customers, cards, devices and addresses."""
    return fraud_cases(read_store(spark, base_dir))


def export_masked_transactions(
    spark: SparkSession, base_dir: str, key: bytes | None = None, path: str | None = None
) -> DataFrame:
    """Write a copy of the store with pseudonyms for personal data; read it back.

    Keep ``key`` secret, and pass it again for the same pseudonyms in a later
    export.  Without one, a new key is made and forgotten.
    """
    store = read_store(spark, base_dir)
    path = path or work_dir(spark, "masked")
    masked(store, key or secrets.token_bytes(32)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
