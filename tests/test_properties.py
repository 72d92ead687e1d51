"""Property tests: upserts, laws between queries and independence from partitioning."""

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import analytics as A
from ledgerlens.schema import STORED_FIELDS

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
STORE_DDL = ",".join(f"{n} {t}" for n, t in STORED_FIELDS)

# Made-up versions for the test: (id, seconds after T0, partition, offset, amount, flag, country).
version_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "A", " a"]),
        st.integers(0, 5),
        st.integers(0, 2),
        st.integers(0, 50),
        st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.sampled_from(["FR", "fr", "DE"])),
    ),
    min_size=0,
    max_size=25,
    unique_by=lambda r: (r[2], r[3]),
)
base_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "d"]), st.one_of(st.none(), st.booleans()), st.sampled_from(["FR", "DE", None])),
    max_size=3,
    unique_by=lambda r: r[0],
)


def brute(base, versions):
    out = {k: (None, f, c) for k, f, c in base}
    latest = {}
    for k, s, p, o, amt, f, c in versions:
        if k not in latest or (s, p, o) > latest[k][0]:
            latest[k] = ((s, p, o), (amt, f, c))
    for k, (_, row) in latest.items():
        out[k] = row
    return out


def test_country_counts_sum_to_summary(spark, sf01, odd):
    for base in (sf01, odd):
        store = spark.read.parquet(f"{base}/txn_store.parquet")
        by_country = A.fraud_count_by_country(store).agg(F.sum("fraud_count")).first()[0]
        assert by_country == A.summary(store).first().fraud_count
        rates = A.fraud_rate_by_country(store).collect()
        assert all(r.flagged + r.unflagged + r.unknown == r.transactions for r in rates)
        assert sum(r.transactions for r in rates) == store.count()


def test_scores_do_not_depend_on_partitioning(spark, sf01):
    from ledgerlens.operators.features import FeatureStats
    from ledgerlens.operators.scoring import load_models, score_fitted, score_per_record

    store = spark.read.parquet(f"{sf01}/txn_store.parquet")
    models = load_models(spark.read.parquet(f"{sf01}/fraud_model.parquet"))
    stats = FeatureStats.fit(spark.read.parquet(f"{sf01}/labelled_txns.parquet"))
    for score in (
        lambda df: score_per_record(df, models, ["transaction_id"]),
        lambda df: score_fitted(df, models, stats, ["transaction_id"]),
    ):
        one = sorted(map(repr, score(store.coalesce(1)).collect()))
        many = sorted(map(repr, score(store.repartition(13)).collect()))
        assert one == many
