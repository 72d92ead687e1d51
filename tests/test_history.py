"""History features against a direct look at every row's past."""

import collections

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import event_time
from ledgerlens.operators import history
from ledgerlens.operators.history import NEW_VALUES, history_features
from ledgerlens.operators.quality import deduplicate
from ledgerlens.plans.labelled_queries import build_history_features
from ledgerlens.schema import LABELLED_FIELDS
from tests.conftest import rows_of


def brute_force(labelled):
    rows = labelled.distinct().withColumn("event_time", event_time(F.col("timestamp"))).collect()
    rows = [r for r in rows if r.customer_id is not None and r.event_time is not None]
    of_customer = collections.defaultdict(list)
    for r in rows:
        of_customer[r.customer_id].append(r)
    out = []
    for r in rows:
        past = [p for p in of_customer[r.customer_id] if p.event_time < r.event_time]
        since = (r.event_time - max(p.event_time for p in past)).total_seconds() if past else None
        new = [None if r[c] is None else r[c] not in {p[c] for p in past} for c in NEW_VALUES.values()]
        ids = {p.transaction_id for p in past if p.transaction_id is not None}
        out.append((r.transaction_id, r.customer_id, r.event_time, r.is_fraud, len(ids), since, *new))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_features_equal_a_look_at_every_past(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = brute_force(spark.read.parquet(f"{base}/labelled_txns.parquet"))
    assert rows_of(build_history_features(spark, base).collect()) == rows_of(expected) and expected


def test_ties_repeats_and_nulls(spark):
    # Made-up rows: id, time, country.  Equal instants, an id sent again, a NULL id, and hours and days between.
    rows = [
        ("a", "2025-01-01 10:00:00", "FR"), ("b", "2025-01-01 10:00:00", "fr"), ("a", "2025-01-01 10:30:00", "FR"),
        (None, "2025-01-01 12:00:00.5", None), ("c", "2025-01-03 00:00:00+02:00", "fr"), ("c", "2025-01-03 00:00:00+02:00", "fr"),
        ("d", "soon", "FR"),
    ]
    full = [tuple({"transaction_id": i, "timestamp": t, "country": c, "customer_id": "x"}.get(n) for n, _ in LABELLED_FIELDS) for i, t, c in rows]
    labelled = spark.createDataFrame(full, ", ".join(f"{n} {t}" for n, t in LABELLED_FIELDS))
    found = history_features(labelled).collect()
    assert rows_of(found) == rows_of(brute_force(labelled))
    last = next(r for r in found if r.transaction_id == "c")
    assert (last.earlier_transactions, last.seconds_since_previous, last.new_country) == (2, 122_399.5, False)
    assert history_features(labelled.limit(0)).collect() == []


def test_rows_are_told_apart_by_columns_not_in_use(spark, monkeypatch):
    # Made-up rows of one payment: a text in one column or the next, NULL, empty, a comma, and both zeros, which are equal.
    others = [{"city": "x"}, {"city": None, "city_size": "x"}, {"city": ""}, {"city": "-"}, {"city": "x,y"}, {"amount": 0.0}, {"amount": -0.0}, {"city": "x"}]
    same = {"transaction_id": "a", "customer_id": "c", "timestamp": "2025-01-01 10:00:00", "country": "FR"}
    full = [tuple((same | o).get(n) for n, _ in LABELLED_FIELDS) for o in others]
    labelled = spark.createDataFrame(full, ", ".join(f"{n} {t}" for n, t in LABELLED_FIELDS))
    grouped = []
    monkeypatch.setattr(history, "deduplicate", lambda rows: grouped.append(rows) or deduplicate(rows))
    assert history_features(labelled).count() == labelled.distinct().count() == 6
    # Texts that no feature uses aren't shuffled to find the distinct rows.
    assert not {"city", "ip_address", "velocity_last_hour"} & set(grouped[0].columns)
