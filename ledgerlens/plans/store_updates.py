"""Jobs that change the stored table: backfills from the topic and manual flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.messages import REPAIRABLE
from ledgerlens.operators import analytics as A
from ledgerlens.operators import store as S
from ledgerlens.operators import topic as T
from ledgerlens.operators.evaluation import manual_overrides
from ledgerlens.operators.scoring import LinearModel, load_models, pick_model
from ledgerlens.session import prepare, work_dir
from ledgerlens.sources.attempts import latest_attempt, write_attempt
from ledgerlens.sources.tables import read_manual_entries, read_messages, read_models, read_store, table_path
from ledgerlens.sources.topic import ordered_messages, read_topic

LIVE_MODEL = "fraud_lr_a"


def store_after_topic(spark: SparkSession, base_dir: str, model_name: str = LIVE_MODEL) -> DataFrame:
    """The stored table with every valid topic message applied (not written)."""
    model = pick_model(load_models(read_models(spark, base_dir)), model_name)
    versions = T.scored_versions(read_messages(spark, base_dir), model=model)
    return S.apply_versions(read_store(spark, base_dir), versions)


def backfill_store_from_topic(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Apply the whole retained topic to the store in one batch run; return the table.

    The topic is parsed once into an outcome table (valid rows with their
    flags, rejected rows with body and reason); the quarantine and the
    store's new versions each read their own part of it.  Everything is written as
    complete attempts under ``root``: running the job again gives the same
    table, and what a broken run left is never read.
    """
    root = root or work_dir(prepare(spark), "backfill")
    return _apply_topic(spark, base_dir, read_messages(spark, base_dir), root, table_path(base_dir, "txn_store")).current()


def _live_model(spark: SparkSession, base_dir: str) -> LinearModel:
    return pick_model(load_models(read_models(spark, base_dir)), LIVE_MODEL)


def _apply_topic(
    spark: SparkSession, base_dir: str, messages: DataFrame, root: str, base_path: str | None
) -> S.VersionedStore:
    """Score ``messages``, write quarantine and versions under ``root``, and return the store."""
    model = _live_model(spark, base_dir)
    outcomes = spark.read.parquet(write_attempt(T.outcomes(messages, model), f"{root}/outcomes"))
    rejected = outcomes.where(F.col("outcome") == "rejected").select(
        "partition", "offset", F.col("message_time").alias("timestamp"), "value", "reject_reason"
    )
    write_attempt(rejected.dropDuplicates(["partition", "offset"]), f"{root}/quarantine")
    store = S.VersionedStore(spark, f"{root}/store", base_path)
    store.write_versions(S.message_versions(outcomes.where(F.col("outcome") == "valid")), "backfill", 0)
    return store


def recover_rejected_messages(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Apply the topic, then repair the messages it rejected and apply those too; return the table.

    A repaired message is a version at its own place in the topic, so it never
    overwrites a later one.  Only the quarantine is parsed again.  What can't be
    repaired stays aside under ``<root>/unrepaired`` with its reason.  The
    table is a new snapshot, which readers use once it is complete; running
    the job again with the same ``root`` leaves it as it is.
    """
    root = root or work_dir(prepare(spark), "recovery")
    store = _apply_topic(spark, base_dir, read_messages(spark, base_dir), root, table_path(base_dir, "txn_store"))
    rejected = spark.read.parquet(latest_attempt(spark, f"{root}/quarantine"))
    write_attempt(rejected.where(~F.col("reject_reason").isin(REPAIRABLE)), f"{root}/unrepaired")
    store.write_versions(T.repaired_versions(rejected, _live_model(spark, base_dir)), "repaired", 0)
    store.compact()
    return store.current()


def publish_and_score(spark: SparkSession, base_dir: str, labelled: DataFrame, root: str) -> DataFrame:
    """Publish a labelled file's rows, then score them into a new stored table; return the table.

    Lines are sent in ascending order of their fields, so the last one sent for
    an id, which the table keeps, doesn't depend on how the file was split.
    Running the job again with the same ``root`` leaves the table as it is.
    """
    topic = write_attempt(ordered_messages(labelled), f"{root}/topic")
    return _apply_topic(spark, base_dir, read_topic(spark, topic), root, None).current()


def summary_after_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four overall counts over the store after the topic has been applied."""
    return A.summary(store_after_topic(spark, base_dir))


def fraud_by_country_after_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged transactions per country over the store after the topic has been applied."""
    return A.fraud_count_by_country(store_after_topic(spark, base_dir))


def add_manual_transactions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store hand-flagged transactions, each replacing any stored row with its id; return the table."""
    root = root or work_dir(prepare(spark), "manual")
    store = S.VersionedStore(spark, root, table_path(base_dir, "txn_store"))
    store.write_versions(S.manual_versions(read_manual_entries(spark, base_dir)), "manual", 0)
    return store.current()


ADD_MANUAL_TRANSACTIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, entry_id DESC) AS rn
    FROM manual_entries WHERE transaction_id IS NOT NULL) WHERE rn = 1),
entered AS (
  SELECT transaction_id,
         replace(strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts,
         amount, is_fraudulent FROM latest)
SELECT transaction_id, customer_id, card_number, timestamp, merchant_category, merchant_type, merchant, amount,
       currency, country, city, city_size, card_type, card_present, device, channel, device_fingerprint, ip_address,
       distance_from_home, high_risk_merchant, transaction_hour, weekend_transaction, velocity_last_hour, text,
       is_fraudulent
FROM txn_store WHERE transaction_id NOT IN (SELECT transaction_id FROM entered)
UNION ALL
SELECT e.transaction_id, NULL, NULL, e.ts, NULL, NULL, NULL, e.amount, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, e.is_fraudulent
FROM entered e
"""


def manual_flag_overrides_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manual entries whose flag disagrees with the stored flag of an existing transaction."""
    return manual_overrides(read_manual_entries(spark, base_dir), read_store(spark, base_dir))


MANUAL_FLAG_OVERRIDES_REPORT_SQL = """
SELECT e.entry_id, e.transaction_id, s.is_fraudulent AS stored_flag, e.is_fraudulent AS entered_flag,
       s.is_fraudulent IS DISTINCT FROM e.is_fraudulent AS changed
FROM manual_entries e JOIN txn_store s ON e.transaction_id = s.transaction_id
"""
