"""Masked copies: pseudonyms that only the key's holder can make, and equal counts."""

import hashlib
import hmac

import pytest

from ledgerlens.operators import analytics as A
from ledgerlens.operators.masking import PSEUDONYMISED, masked
from ledgerlens.plans.store_queries import export_masked_transactions
from ledgerlens.schema import STORED_COLUMNS
from tests.conftest import rows_of

# A made-up key for the test.
KEY = b"a made-up key of 32 bytes, so it"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_pseudonyms_are_keyed_codes_of_the_values(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    store = spark.read.parquet(f"{base}/txn_store.parquet")
    copy = export_masked_transactions(spark, base, KEY, f"{scratch}/masked")

    def expected(row):
        out = row.asDict() | {"text": None}
        for c in PSEUDONYMISED:
            if row[c] is not None:
                out[c] = hmac.new(KEY, f"{c}:{row[c]}".encode(), hashlib.sha256).hexdigest()
        return tuple(out[c] for c in STORED_COLUMNS)

    assert copy.columns == STORED_COLUMNS
    assert rows_of(copy.collect()) == rows_of([expected(r) for r in store.collect()])
    assert A.summary(copy).collect() == A.summary(store).collect()
    others = [c for c in A.customer_summary(store).columns if c != "customer_id"]
    assert rows_of(A.customer_summary(copy).select(*others).collect()) == rows_of(A.customer_summary(store).select(*others).collect())


def test_the_key_stays_out_of_plans(spark, sf01):
    frame = masked(spark.read.parquet(f"{sf01}/txn_store.parquet"), KEY)
    frame.collect()
    plan = frame._jdf.queryExecution().toString().lower()
    for mixed in (0, 0x36, 0x5C):
        assert bytes(b ^ mixed for b in KEY[:8]).hex() not in plan and repr(bytes(b ^ mixed for b in KEY[:8]))[2:-1].lower() not in plan


def test_short_keys_are_refused(spark, sf01):
    with pytest.raises(ValueError):
        masked(spark.read.parquet(f"{sf01}/txn_store.parquet"), b"short")
