"""Publishing a labelled file, scoring it into a new table, and checking what arrived."""

import datetime as dt
import json

from ledgerlens.operators import topic as T
from ledgerlens.plans.store_updates import publish_and_score
from ledgerlens.schema import LABELLED_SCHEMA, TOPIC_SCHEMA

# Made-up transactions for the test.
LINE = {
    "customer_id": "c", "card_number": "1", "timestamp": "2025-03-01 10:00:00", "merchant_category": "retail",
    "merchant_type": "online", "merchant": "m", "amount": 5.0, "currency": "USD", "country": "FR", "city": "x",
    "city_size": "small", "card_type": "debit", "card_present": False, "device": "d", "channel": "web",
    "device_fingerprint": "f", "ip_address": "i", "distance_from_home": 1, "high_risk_merchant": True,
    "transaction_hour": 1, "weekend_transaction": False, "velocity_last_hour": "v",
}


def lines(spark, rows):
    return spark.createDataFrame([{**LINE, "text": None, "is_fraud": False, **r} for r in rows], LABELLED_SCHEMA)


def messages(spark, bodies):
    sent = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(0, i, sent + dt.timedelta(seconds=i), b if isinstance(b, str) else json.dumps({**LINE, **b})) for i, b in enumerate(bodies)]
    # Every message is delivered twice.
    return spark.createDataFrame(rows + rows, TOPIC_SCHEMA)


def test_delivery_status(spark):
    labelled = lines(spark, [
        {"transaction_id": "same"}, {"transaction_id": "same", "amount": 7.0}, {"transaction_id": "empty", "merchant": ""},
        {"transaction_id": "changed"}, {"transaction_id": "rejected"}, {"transaction_id": "missing"},
        {"transaction_id": None}, {"transaction_id": ""},
    ])
    topic = messages(spark, [
        {"transaction_id": "same", "amount": 1.0}, {"transaction_id": "same", "amount": 7.0}, {"transaction_id": "same", "amount": "x"},
        {"transaction_id": "empty", "merchant": None}, {"transaction_id": "changed"}, {"transaction_id": "changed", "city": "X"},
        {"transaction_id": "rejected", "extra": 1}, {"transaction_id": "topic only"}, {"transaction_id": None}, "junk",
    ])
    assert {tuple(r) for r in T.delivery_status(labelled, topic).collect()} == {
        ("same", 3, 1, "delivered"), ("empty", 1, 0, "delivered"), ("changed", 2, 0, "changed"),
        ("rejected", 1, 1, "rejected"), ("missing", 0, 0, "missing"),
    }


def test_the_greatest_valid_line_of_an_id_is_kept(spark, sf001, scratch):
    rows = [
        {"transaction_id": "a", "customer_id": "c2"}, {"transaction_id": "a", "customer_id": "c1", "amount": 9.0},
        {"transaction_id": "a", "customer_id": "c3", "text": "a note"}, {"transaction_id": "b", "country": None}, {"transaction_id": None},
    ]
    table = publish_and_score(spark, sf001, lines(spark, rows), scratch).collect()
    assert [(r.transaction_id, r.customer_id, r.amount, r.text) for r in table] == [("a", "c2", 5.0, None)]
    relabelled = lines(spark, [{**r, "is_fraud": True} for r in reversed(rows)])
    assert publish_and_score(spark, sf001, relabelled, scratch).collect() == table
