"""Message validation and decoding against a plain-Python reading of each body."""

import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import messages as M
from ledgerlens.operators import topic as T
from ledgerlens.schema import BOOLEAN_FEATURES, FEATURES, TRANSACTION_COLUMNS, TRANSACTION_FIELDS

INTEGRAL = ("distance_from_home", "transaction_hour")


def brute_reason(body):
    try:
        obj = json.loads(body)
    except Exception:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    tid = obj.get("transaction_id")
    if "transaction_id" not in obj or tid is None or (isinstance(tid, float) and math.isnan(tid)):
        return "missing_id"
    if any(f not in obj for f in FEATURES):
        return "missing_feature"
    if any(k not in TRANSACTION_COLUMNS for k in obj):
        return "unexpected_feature"
    if any(isinstance(obj[f], float) and not math.isfinite(obj[f]) for f in FEATURES):
        return "non_finite"
    for f in FEATURES:
        x = obj[f]
        if x is None:
            continue
        number = isinstance(x, (int, float)) and not isinstance(x, bool)
        if f == "amount":
            ok = number
        elif f in INTEGRAL:
            ok = number and float(x).is_integer()
        elif f in BOOLEAN_FEATURES:
            ok = isinstance(x, bool)
        else:
            ok = isinstance(x, str)
        if not ok:
            return "type_mismatch"
    return None


def brute_decode(body):
    obj = json.loads(body)
    out = {}
    for name, t in TRANSACTION_FIELDS:
        x = obj.get(name)
        if isinstance(x, float) and not math.isfinite(x):
            x = None
        if x is None:
            out[name] = None
        elif t == "string":
            out[name] = x if isinstance(x, str) else (str(x) if isinstance(x, int) and not isinstance(x, bool) else x)
        elif t == "double":
            out[name] = float(x)
        elif t == "int":
            out[name] = int(x)
        else:
            out[name] = x
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reasons_match_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    msgs = spark.read.parquet(f"{base}/txn_messages.parquet")
    got = {(r.partition, r.offset): r.reject_reason for r in T.reject_reasons(msgs).collect()}
    raw = msgs.select("partition", "offset", "value").collect()
    assert len(got) == len({(r.partition, r.offset) for r in raw})
    for r in raw:
        assert got[(r.partition, r.offset)] == brute_reason(r.value), r.value[:200]


def test_decoded_fields_match_plain_python(spark, sf01):
    msgs = spark.read.parquet(f"{sf01}/txn_messages.parquet")
    bodies = {(r.partition, r.offset): r.value for r in msgs.collect()}
    decoded = T.decoded(msgs).collect()
    assert len(decoded) == sum(1 for v in set(bodies.items()) if brute_reason(v[1]) is None)
    for row in decoded:
        expected = brute_decode(bodies[(row.partition, row.offset)])
        for name, _ in TRANSACTION_FIELDS:
            assert row[name] == expected[name], (name, row[name], expected[name])


# Made-up message bodies for the test: one valid message and single changes to it.
VALID = {
    "transaction_id": "TXTEST0001", "customer_id": "CU1", "card_number": "4000000000000001",
    "timestamp": "2025-03-01 10:00:00", "merchant_category": "retail", "merchant_type": "online",
    "merchant": "Shop", "amount": 12.5, "currency": "USD", "country": "United States", "city": "Town",
    "city_size": "small", "card_type": "debit", "card_present": False, "device": "web", "channel": "web",
    "device_fingerprint": "ab" * 16, "ip_address": "192.0.2.1", "distance_from_home": 3,
    "high_risk_merchant": True, "transaction_hour": 10, "weekend_transaction": False,
    "velocity_last_hour": "cnt=1",
}


def body(**changes):
    obj = dict(VALID)
    for k, v in changes.items():
        if v is KeyError:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


EDGE_CASES = [
    ('{"amount":', "malformed_json"),
    ("", "malformed_json"),
    ("null", "malformed_json"),
    ("42", "malformed_json"),
    ("[1, 2]", "malformed_json"),
    (body(transaction_id=KeyError), "missing_id"),
    (body(transaction_id=None), "missing_id"),
    (body(transaction_id=None).replace('"transaction_id": null', '"transaction_id": NaN'), "missing_id"),
    (body(amount=KeyError), "missing_feature"),
    (body(is_fraud=True), "unexpected_feature"),
    (body(text="note"), "unexpected_feature"),
    (body(amount=None).replace('"amount": null', '"amount": NaN'), "non_finite"),
    (body(city=None).replace('"city": null', '"city": NaN'), "non_finite"),
    (body(amount=None).replace('"amount": null', '"amount": Infinity'), "non_finite"),
    (body(amount="abc"), "type_mismatch"),
    (body(amount="12,50"), "type_mismatch"),
    (body(transaction_hour=1.5), "type_mismatch"),
    (body(card_present="yes"), "type_mismatch"),
    (body(currency=5), "type_mismatch"),
    (body(amount=5), None),
    (body(transaction_hour=1.0), None),
    (body(card_number=4000000000000001), None),
    (body(city=None, amount=None, card_present=None), None),
    (body(merchant=KeyError), None),
    (body(merchant=None).replace('"merchant": null', '"merchant": NaN'), None),
    (json.dumps(dict(reversed(list(VALID.items())))), None),
    (json.dumps(VALID, indent=2), None),
    (body() + ',"x":1', "malformed_json"),
    (body() + ',"end_of_message_body":1} z', "malformed_json"),
    (body() + "," + body(), "malformed_json"),
    (body() + ",{}],[1", "malformed_json"),
]


def test_edge_case_reasons(spark):
    rows = [(0, i, b) for i, (b, _) in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string").withColumn(
        "timestamp", F.current_timestamp()
    )
    got = {r.offset: r.reject_reason for r in T.reject_reasons(df).collect()}
    for i, (b, expected) in enumerate(EDGE_CASES):
        assert got[i] == expected, b
        assert brute_reason(b) == expected, b


def test_edge_case_decoding(spark):
    cases = [body(amount=5), body(transaction_hour=1.0), body(card_number=4000000000000001),
             body(merchant=KeyError), body(city=None), json.dumps({**VALID, "merchant": "Café"}),
             body(card_number=int("1234567890" * 4)), body(merchant='"NaN"'), body(merchant=float("nan")), body(merchant=' "a\\b"\n')]
    rows = [(0, i, b) for i, b in enumerate(cases)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string").withColumn(
        "timestamp", F.current_timestamp()
    )
    out = {r.offset: r for r in T.decoded(df).collect()}
    assert out[0].amount == 5.0
    assert out[1].transaction_hour == 1
    assert out[2].card_number == "4000000000000001"
    assert out[3].merchant is None
    assert out[4].city is None
    assert out[5].merchant == "Café"
    assert out[6].card_number == "1234567890" * 4
    assert [out[i].merchant for i in (7, 8, 9)] == ['"NaN"', None, ' "a\\b"\n']
    # Key order does not matter: a reversed body decodes to the same row.
    rev = spark.createDataFrame([(0, 0, json.dumps(dict(reversed(list(VALID.items())))))], "partition int, offset bigint, value string")
    rev = rev.withColumn("timestamp", F.current_timestamp())
    a = T.decoded(rev).drop("message_time").first().asDict()
    fwd = spark.createDataFrame([(0, 0, json.dumps(VALID))], "partition int, offset bigint, value string")
    b = T.decoded(fwd.withColumn("timestamp", F.current_timestamp())).drop("message_time").first().asDict()
    assert a == b


def test_validation_runs_in_the_jvm(spark, sf01):
    msgs = spark.read.parquet(f"{sf01}/txn_messages.parquet")
    plan = T.decoded(msgs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    # The body is parsed in one place, and no filter holds a copy of the parser or the checks.
    filters = [line for line in plan.splitlines() if " Filter " in line or "+- Filter" in line]
    assert plan.count("from_json") == 2 and filters and not any("_parsed" in f or "from_json" in f for f in filters)
    assert M.REJECT_REASONS[0] == "malformed_json"


def test_only_one_whole_object_is_a_body(spark):
    # Made-up bodies: the first two are one object, the others aren't.
    bodies = ['{"a": 1}', ' {"a": {"b": "}"}}\n', '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}}', "{'a': 1}", "", "null", "42", '[{"a": 1}]', '{"a": 1', None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, value string")
    got = [r[0] for r in rows.orderBy("i").select(M.parse_body(F.col("value")).isNotNull()).collect()]
    assert got == [True, True] + [False] * 10
