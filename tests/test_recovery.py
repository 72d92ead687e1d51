"""Rejected messages, repaired and applied late; and both writers of the store at once."""

import json
import math

import pytest

from ledgerlens.operators.scoring import load_models, pick_model
from ledgerlens.plans import store_updates as SU
from ledgerlens.operators import topic as T
from ledgerlens.schema import FEATURES, STORED_COLUMNS, TOPIC_SCHEMA
from tests.test_messages import brute_decode, brute_reason


def stored(df):
    return {r.transaction_id: tuple(r) for r in df.select(*STORED_COLUMNS).collect()}


def repaired_body(body):
    """The body with each feature at fault blanked, or None if that isn't enough."""
    if brute_reason(body) in (None, "malformed_json", "missing_id"):
        return None
    obj = json.loads(body)
    fine = dict.fromkeys(FEATURES)
    for f in FEATURES:
        alone = json.dumps({"transaction_id": "x", **dict.fromkeys(FEATURES), f: obj.get(f)})
        if brute_reason(alone) is None:
            fine[f] = obj.get(f)
    return json.dumps(obj | fine)


def brute_table(base, messages, model):
    table = {r.transaction_id: ((0,), tuple(r)) for r in base.select(*STORED_COLUMNS).collect()}
    for m in messages.collect():
        repaired = repaired_body(m.value)
        body = repaired or (m.value if brute_reason(m.value) is None else None)
        if body is None:
            continue
        row, note = brute_decode(body), json.loads(body).get("text")
        margin = model.intercept + sum(model.weights.get(f, 0.0) for f in FEATURES if row[f] is True)
        row |= {"text": note if repaired and isinstance(note, str) else None, "is_fraudulent": margin > 0}
        version = (1, m.timestamp, m.partition, m.offset)
        if row["transaction_id"] not in table or table[row["transaction_id"]][0] < version:
            table[row["transaction_id"]] = (version, tuple(row[c] for c in STORED_COLUMNS))
    return {key: row for key, (_, row) in table.items()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_recovered_table_equals_all_versions_in_order(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    messages, store = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("txn_messages", "txn_store"))
    model = pick_model(load_models(spark.read.parquet(f"{base}/fraud_model.parquet")), SU.LIVE_MODEL)
    expected = brute_table(store, messages, model)
    assert stored(SU.recover_rejected_messages(spark, base, scratch)) == expected
    assert stored(SU.recover_rejected_messages(spark, base, scratch)) == expected
    assert expected != stored(SU.store_after_topic(spark, base))


def test_only_what_is_wrong_is_blanked(spark, sf001):
    # Made-up messages: one with several faults and a note, one with a note that isn't text, one without an id.
    fine = dict.fromkeys(FEATURES) | {"transaction_id": "a", "customer_id": 7, "amount": 5, "country": "FR"}
    faulty = json.dumps(fine | {"amount": math.nan, "city": 3, "transaction_hour": 1.5, "card_present": "yes", "text": "call", "extra": 1})
    numbered = {k: v for k, v in fine.items() if k != "device"} | {"transaction_id": "b", "text": 5}
    bodies = [faulty, json.dumps(numbered), json.dumps({"amount": 1}), json.dumps(fine)]
    rows = spark.createDataFrame([(0, i, None, b) for i, b in enumerate(bodies)], TOPIC_SCHEMA)
    model = pick_model(load_models(spark.read.parquet(f"{sf001}/fraud_model.parquet")), SU.LIVE_MODEL)
    found = {r.transaction_id: r for r in T.repaired_versions(rows, model).collect()}
    assert set(found) == {"a", "b"}
    a, b = found["a"], found["b"]
    assert (a.amount, a.city, a.transaction_hour, a.card_present, a.country, a.customer_id, a.text) == (None, None, None, None, "FR", "7", "call")
    assert (b.amount, b.device, b.text) == (5.0, None, None)
