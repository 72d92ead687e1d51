"""Distributed numbering and running totals against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlens.operators.ordering import number_within_key, running_totals


def test_number_within_key_with_a_hot_key(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(6000):
        # A third of the rows share one key; times collide within seconds.
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 400)}"
        rows.append((key, t0 + dt.timedelta(milliseconds=rng.randint(0, 20_000)), rng.randint(0, 3), i))
    df = spark.createDataFrame(rows, "k string, t timestamp, p int, o bigint")
    got = {(r.k, r.o): (r.seq, r.seq_total) for r in number_within_key(df, "k", "t", ["p", "o"]).collect()}
    by_key = {}
    for k, t, p, o in rows:
        by_key.setdefault(k, []).append((t, p, o))
    for k, items in by_key.items():
        for i, (_, _, o) in enumerate(sorted(items), start=1):
            assert got[(k, o)] == (i, len(items))


def test_number_within_key_shuffles_rows_once(spark):
    df = spark.range(1000).select(
        (F.col("id") % 7).cast("string").alias("k"), F.timestamp_seconds(F.col("id")).alias("t"), F.col("id").alias("o")
    )
    plan = number_within_key(df, "k", "t", ["o"])._jdf.queryExecution().executedPlan().toString()
    # One exchange for the rows (numbering and join share it), two for the small count table.
    assert plan.count("Exchange hashpartitioning(k") <= 3


def test_running_totals_match_python(spark):
    rng = random.Random(5)
    rows = [(float(i) + rng.random(), rng.randint(0, 3), rng.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "m double, a long, b long")
    got = {r.m: (r.cum_a, r.cum_b) for r in running_totals(df, [F.col("m").desc()], ["m"], ["a", "b"]).collect()}
    ca = cb = 0
    for m, a, b in sorted(rows, reverse=True):
        ca += a
        cb += b
        assert got[m] == (ca, cb)
