"""Topic reports, approximate queries and date handling against brute-force versions."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import event_time, utc_iso_text, written_date
from ledgerlens.operators import topic as T
from ledgerlens.plans import store_queries as SQ


@pytest.fixture(scope="module")
def messages(spark, odd):
    return spark.read.parquet(f"{odd}/txn_messages.parquet")


@pytest.fixture(scope="module")
def decoded_rows(messages):
    return T.decoded(messages).collect()


def py_event_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,9})?([+-]\d{2}:\d{2})?", text.strip())
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1) + " " + m.group(2), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(3) or ".0")[1:].ljust(6, "0")[:6])
    tz = dt.timezone.utc
    if m.group(4):
        sign = 1 if m.group(4)[0] == "+" else -1
        h, mi = map(int, m.group(4)[1:].split(":"))
        tz = dt.timezone(sign * dt.timedelta(hours=h, minutes=mi))
    return base.replace(microsecond=micros, tzinfo=tz)


def test_late_report_matches_brute_force(spark, messages, decoded_rows):
    days = defaultdict(lambda: [0, 0, 0, 0, None])
    for r in decoded_rows:
        arrival = r.message_time.astimezone(dt.timezone.utc)
        d = days[arrival.date()]
        d[0] += 1
        ev = py_event_time(r.timestamp)
        if ev is not None:
            delay = (arrival - ev).total_seconds()
            d[1] += 1
            d[2] += delay > 3600
            d[3] += delay < 0
            d[4] = delay if d[4] is None else max(d[4], delay)
    got = {r.arrival_date: r for r in T.late_report(messages).collect()}
    assert set(got) == set(days)
    for day, (n, timed, late, neg, worst) in days.items():
        g = got[day]
        assert (g.messages, g.timed, g.late_over_hour, g.negative_delay) == (n, timed, late, neg)
        assert (g.max_delay_seconds is None and worst is None) or g.max_delay_seconds == pytest.approx(worst, abs=1e-6)


def test_version_history_and_latest(spark, messages, decoded_rows):
    by_id = defaultdict(list)
    for r in decoded_rows:
        by_id[r.transaction_id].append((r.message_time, r.partition, r.offset))
    history = {(r.partition, r.offset): r for r in T.version_history(messages).collect()}
    latest = {r.transaction_id: r for r in T.latest_per_transaction(messages).collect()}
    assert set(latest) == set(by_id)
    for tid, versions in by_id.items():
        ordered = sorted(versions)
        for i, (_, p, o) in enumerate(ordered, start=1):
            assert history[(p, o)].version == i
            assert history[(p, o)].is_latest == (i == len(ordered))
        assert (latest[tid].partition, latest[tid].offset) == ordered[-1][1:]
        assert latest[tid].versions == len(ordered)


def test_reject_counts_law(spark, messages):
    counts = T.reject_counts(messages).collect()
    assert sum(r.messages for r in counts) == messages.select("partition", "offset").distinct().count()


def test_approximate_queries_within_bounds(spark, sf01):
    store = spark.read.parquet(f"{sf01}/txn_store.parquet")
    exact = SQ.transaction_summary(spark, sf01).first()
    approx = SQ.approx_transaction_summary(spark, sf01).first()
    assert approx.total_transactions == exact.total_transactions and approx.fraud_count == exact.fraud_count
    assert abs(approx.unique_customers - exact.unique_customers) <= 0.05 * exact.unique_customers
    for r in SQ.approx_amount_quantiles(spark, sf01).collect():
        amounts = sorted(
            x.amount for x in store.where(
                (F.col("currency") == r.currency) & (F.col("is_fraudulent") == r.is_fraudulent) & F.col("amount").isNotNull()
            ).collect()
        )
        assert len(amounts) == r.rows
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * r.rows)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * r.rows)
    flagged = store.where(F.col("is_fraudulent") & F.col("merchant").isNotNull())
    total = flagged.count()
    truth = {r.merchant: r["count"] for r in flagged.groupBy("merchant").count().collect()}
    heavy = {r.merchant: r.flagged_estimate for r in SQ.approx_heavy_merchants_by_flagged(spark, sf01).collect()}
    assert {m for m, n in truth.items() if n >= 0.01 * total} <= set(heavy)
    assert all(truth[m] >= 0.009 * total and abs(heavy[m] - truth[m]) <= 0.001 * total for m in heavy)


def test_date_expressions(spark):
    texts = ["2025-03-09 23:30:00-05:00", " 2025-03-09T10:00:00 ", "2025-03-09", "09/03/2025 10:00", "n/a", "",
             "2025-02-30 10:00:00", "0000-00-00 00:00:00", None, "2025-03-0910:00", "2025-03-09 10:00:00.5+02:00",
             "\u00a02025-03-09\u3000", "\u202f2025-03-09 \u2003"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.e) for r in df.select(written_date(F.col("t")).alias("d"), event_time(F.col("t")).alias("e")).collect()]
    d = dt.date(2025, 3, 9)
    assert [g[0] for g in got] == [d, d, d, None, None, None, None, None, None, None, d, d, d]
    utc = dt.timezone.utc
    expected_events = [
        dt.datetime(2025, 3, 10, 4, 30, tzinfo=utc), dt.datetime(2025, 3, 9, 10, 0, tzinfo=utc), None, None, None,
        None, None, None, None, None, dt.datetime(2025, 3, 9, 8, 0, 0, 500000, tzinfo=utc), None, None,
    ]
    for (_, e), x in zip(got, expected_events):
        assert (e is None and x is None) or e.astimezone(utc) == x
    ts = spark.createDataFrame(
        [(dt.datetime(2025, 1, 2, 3, 4, 5, 600, tzinfo=utc),), (dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=utc),)], "ts timestamp"
    )
    assert [r.s for r in ts.select(utc_iso_text(F.col("ts")).alias("s")).collect()] == [
        "2025-01-02T03:04:05.000600", "2025-01-02T03:04:05",
    ]


def test_landing_twice_adds_each_message_once(spark, messages, scratch):
    path = f"{scratch}/raw"
    first = messages.where(F.col("offset") < 500)
    T.land_raw(first, None).write.parquet(path)
    for _ in range(2):
        landed = spark.read.parquet(path)
        T.land_raw(messages, landed).write.mode("append").parquet(path)
    back = spark.read.parquet(path)
    assert back.count() == back.select("partition", "offset").distinct().count()
    assert sorted(back.collect()) == sorted(T.raw_messages(messages).collect())


def test_landing_appends_only_new_positions(spark, messages, scratch):
    path = f"{scratch}/raw_many"
    T.land_raw(messages.where(F.col("offset") < 300), None).write.parquet(path)
    T.land_raw(messages, spark.read.parquet(path)).write.mode("append").parquet(path)
    back = spark.read.parquet(path)
    assert sorted(back.collect()) == sorted(T.raw_messages(messages).collect())


def test_customer_activity_by_brute_force(spark, odd):
    store = spark.read.parquet(f"{odd}/txn_store.parquet")
    rows = store.withColumn("at", F.unix_micros(event_time(F.col("timestamp")))).where("customer_id IS NOT NULL AND at IS NOT NULL").collect()
    expected = []
    for row in rows:
        hour = [r for r in rows if r.customer_id == row.customer_id and row.at - 3_600_000_000 <= r.at <= row.at]
        expected.append((row.transaction_id, len(hour), len({r.merchant for r in hour} - {None}), len({r.country for r in hour} - {None})))
    got = SQ.customer_activity_last_hour(spark, odd).select("transaction_id", "transactions", "merchants", "countries").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert len(got) > 1
