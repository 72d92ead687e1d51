"""Streams equal their batch counterparts, across micro-batch splits, restarts and crashes."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import topic as T
from ledgerlens.operators.scoring import load_models, pick_model
from ledgerlens.plans import store_updates as SU
from ledgerlens.schema import STORED_COLUMNS
from ledgerlens.sources.attempts import latest_attempt
from ledgerlens.streaming import monitors as MON
from tests.conftest import rows_of
from tests.streams import in_folders


def live_model(spark, base):
    return pick_model(load_models(spark.read.parquet(f"{base}/fraud_model.parquet")), "fraud_lr_a")


def table(df):
    return rows_of(df.select(*STORED_COLUMNS).collect())


@pytest.fixture(scope="module")
def batch_table(spark, sf01):
    return table(SU.store_after_topic(spark, sf01))


def test_backfill_parses_once_and_equals_batch(spark, sf01, scratch, batch_table):
    root = os.path.join(scratch, "backfill")
    assert table(SU.backfill_store_from_topic(spark, sf01, root)) == batch_table
    assert table(SU.backfill_store_from_topic(spark, sf01, root)) == batch_table
    quarantine = spark.read.parquet(latest_attempt(spark, os.path.join(root, "quarantine")))
    expected = T.quarantine(spark.read.parquet(f"{sf01}/txn_messages.parquet"))
    assert rows_of(quarantine.collect()) == rows_of(expected.collect())


def test_event_times_do_not_run_ahead_of_arrival(spark):
    # Made-up messages for the test: in order, dated far ahead, without a readable time.
    sent = [("2024-01-01 10:00:00",), ("2099-01-01 00:00:00",), ("soon",)]
    rows = spark.createDataFrame(sent, "timestamp string").withColumn("message_time", F.lit("2024-01-01 12:00:00").cast("timestamp"))
    got = [r[0] for r in rows.select(MON.event_time_by_arrival().cast("string")).collect()]
    assert got == ["2024-01-01 10:00:00", "2024-01-01 12:00:00", None]


def test_ranges_merge_where_they_touch(spark):
    from ledgerlens.streaming.delivery import merged_ranges

    rows = [(0, 5, 9), (0, 0, 3), (0, 4, 4), (0, 6, 7), (0, 12, 12), (0, 12, 12), (1, 3, 3), (1, 1, 1)]
    merged = merged_ranges(spark.createDataFrame(rows, "partition int, first long, last long"))
    assert sorted(map(tuple, merged.collect())) == [(0, 0, 9), (0, 12, 12), (1, 1, 1), (1, 3, 3)]


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    return in_folders(spark, sf001, str(tmp_path_factory.mktemp("folders")), 3)
