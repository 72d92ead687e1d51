"""Fraud cases against a union-find over all flagged rows."""

import collections

import pytest

from ledgerlens.operators.cases import fraud_cases
from ledgerlens.plans.sql_snippets import written_date_sql
from ledgerlens.plans.store_queries import group_fraud_cases
from ledgerlens.schema import STORED_FIELDS
from tests.conftest import duck


def brute_force(rows):
    """{id: (case, transactions, customers)} for rows of (id, customer, card, device, address, date)."""
    parent = {r[0]: r[0] for r in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    seen = {}
    for tid, customer, card, device, address, date in rows:
        marks = [("customer", customer), ("card", card), ("device", device)]
        marks += [("address", address, date)] if date is not None else []
        for mark in (m for m in marks if m[1]):
            a, b = sorted((root(tid), root(seen.setdefault(mark, tid))))
            parent[b] = a
    cases = collections.defaultdict(list)
    for r in rows:
        cases[root(r[0])].append(r)
    return {r[0]: (case, len(of), len({x[1] for x in of if x[1]})) for case, of in cases.items() for r in of}


def found(df):
    return {r.transaction_id: (r.case_id, r.case_transactions, r.case_customers) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cases_equal_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck(base).execute(
        "SELECT transaction_id, customer_id, card_number, device_fingerprint, ip_address, "
        f"{written_date_sql('timestamp')} FROM txn_store WHERE is_fraudulent"
    ).fetchall()
    assert found(group_fraud_cases(spark, base)) == brute_force(rows)


def store(spark, rows):
    """Made-up stored rows: id, customer, card, device, address, timestamp and flag."""
    names = ["transaction_id", "customer_id", "card_number", "device_fingerprint", "ip_address", "timestamp", "is_fraudulent"]
    full = [tuple(dict(zip(names, r)).get(n) for n, _ in STORED_FIELDS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{n} {t}" for n, t in STORED_FIELDS))


def test_long_chains_addresses_and_blanks(spark):
    # Each customer shares a card with the next one, in shuffled order of ids.
    ids = [f"T{(i * 37) % 60:03d}" for i in range(60)]
    chain = [(tid, f"c{i // 2}", f"k{(i + 1) // 2}", None, None, None, True) for i, tid in enumerate(ids)]
    others = [
        ("U1", "", None, "", "1.1.1.1", "2025-01-01 10:00:00", True),
        ("U2", "", None, "", "1.1.1.1", "2025-01-01 23:00:00", True),
        ("U3", None, None, None, "1.1.1.1", "2025-01-02 10:00:00", True),
        ("U4", None, None, None, "1.1.1.1", None, True),
        ("U5", None, None, None, "1.1.1.1", None, True),
        # Rows that aren't flagged link nothing.
        ("U6", "c0", None, "d", None, None, False),
        ("U7", "C0", None, "d", None, None, True),
        ("U8", "c0 ", None, "d ", None, None, None),
    ]
    cases = found(fraud_cases(store(spark, chain + others)))
    assert {cases[i] for i in ids} == {("T000", 60, 30)}
    assert {k: v for k, v in cases.items() if k.startswith("U")} == {
        "U1": ("U1", 2, 0), "U2": ("U1", 2, 0), "U3": ("U3", 1, 0), "U4": ("U4", 1, 0), "U5": ("U5", 1, 0), "U7": ("U7", 1, 1),
    }


def test_no_rows_give_no_cases(spark):
    assert found(fraud_cases(store(spark, []))) == {}
