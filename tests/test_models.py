"""Feature preparation, scoring, thresholds and training against plain numpy/pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.evaluation import best_threshold
from ledgerlens.operators.features import FeatureStats, fitted_features
from ledgerlens.operators.scoring import load_models, pick_model, score_per_record
from ledgerlens.operators.training import train_logistic
from ledgerlens.plans import model_queries as MQ
from ledgerlens.schema import BOOLEAN_FEATURES, CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def labelled(spark, sf01):
    return spark.read.parquet(f"{sf01}/labelled_txns.parquet")


@pytest.fixture(scope="module")
def stats(labelled):
    return FeatureStats.fit(labelled)


def pandas_features(pdf, lab):
    out = pd.DataFrame(index=pdf.index)
    for f in NUMERIC_FEATURES:
        x = lab[f].astype("float64").dropna()
        mean = x.mean() if len(x) else 0.0
        std = x.std(ddof=0) if len(x) else 1.0
        std = 1.0 if (std == 0 or np.isnan(std)) else std
        out[f] = ((pdf[f].astype("float64") - mean) / std).fillna(0.0)
    for f in CATEGORICAL_FEATURES:
        vocab = sorted(set(lab[f].dropna()), key=lambda s: s.encode("utf-8"))
        codes = {v: i for i, v in enumerate(vocab)}
        out[f] = [codes.get(v, len(vocab)) if isinstance(v, str) else len(vocab) for v in pdf[f]]
    for f in BOOLEAN_FEATURES:
        out[f] = [1 if v is True else 0 for v in pdf[f]]
    return out[FEATURES].astype("float64")


def test_fitted_features_match_pandas(spark, sf01, labelled, stats):
    store = spark.read.parquet(f"{sf01}/txn_store.parquet")
    got = fitted_features(store, stats, ["transaction_id"]).toPandas().set_index("transaction_id").sort_index()
    pdf = store.toPandas().set_index("transaction_id").sort_index()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    expected = pandas_features(pdf, labelled.toPandas().astype(object).where(labelled.toPandas().notna(), None))
    np.testing.assert_allclose(got[FEATURES].astype("float64").to_numpy(), expected.to_numpy(), rtol=1e-12, atol=1e-12)


def test_per_record_mode_ignores_numbers_and_categories(spark, sf01):
    store = spark.read.parquet(f"{sf01}/txn_store.parquet")
    models = load_models(spark.read.parquet(f"{sf01}/fraud_model.parquet"))
    changed = store.withColumn("amount", F.lit(1e9)).withColumn("country", F.lit("Elsewhere")).withColumn(
        "distance_from_home", F.lit(99999)
    )
    a = sorted(score_per_record(store, models, ["transaction_id"]).collect())
    b = sorted(score_per_record(changed, models, ["transaction_id"]).collect())
    assert a == b


def test_custom_predictor_equals_linear_scoring(spark, sf01):
    got = {r.transaction_id: r.is_fraudulent for r in MQ.score_with_custom_predictor(spark, sf01).collect()}
    ref = MQ.score_reference_mode(spark, sf01).where(F.col("model_name") == "fraud_lr_a")
    expected = {r.transaction_id: r.is_fraudulent for r in ref.collect()}
    assert got == expected


def brute_threshold(margins, labels):
    best = None
    positives = sum(labels)
    if positives == 0:
        return None
    for t in sorted(set(margins)):
        tp = sum(1 for m, y in zip(margins, labels) if m >= t and y)
        fp = sum(1 for m, y in zip(margins, labels) if m >= t and not y)
        fn = positives - tp
        f1 = 2 * tp / (2 * tp + fp + fn)
        if best is None or f1 > best[1] or (f1 == best[1] and t > best[0]):
            best = (t, f1, tp, fp, fn)
    return best


def test_threshold_matches_brute_force(spark, sf01, labelled, stats):
    model = pick_model(load_models(spark.read.parquet(f"{sf01}/fraud_model.parquet")), "fraud_lr_a")
    rows = labelled.where(F.col("is_fraud").isNotNull())
    scored = fitted_features(rows, stats, ["is_fraud"]).select(model.margin().alias("m"), "is_fraud").collect()
    pairs = [(r.m, r.is_fraud) for r in scored if math.isfinite(r.m)]
    expected = brute_threshold([p[0] for p in pairs], [p[1] for p in pairs])
    got = best_threshold(labelled, model, stats).first()
    assert got.threshold == pytest.approx(expected[0], abs=1e-12)
    assert (got.f1, got.tp, got.fp, got.fn) == (pytest.approx(expected[1]), expected[2], expected[3], expected[4])


def newton_logistic(x, y, l2):
    """Minimise mean log(1 + exp(-y (b + w.x))) + l2 |w|^2 by Newton's method."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(d + 1)
    reg = np.full(d + 1, 2 * l2)
    reg[0] = 0.0
    for _ in range(100):
        z = xa @ theta
        p = 1 / (1 + np.exp(-z))
        t = (y > 0).astype(float)
        grad = xa.T @ (p - t) / n + reg * theta
        hess = (xa * (p * (1 - p))[:, None]).T @ xa / n + np.diag(reg)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


def test_training_reaches_the_unique_optimum(spark, labelled, stats):
    model = train_logistic(labelled, stats)
    rows = labelled.where(F.col("is_fraud").isNotNull())
    prepared = fitted_features(rows, stats, ["is_fraud"]).toPandas()
    x = prepared[FEATURES].astype("float64").to_numpy()
    y = np.where(prepared["is_fraud"].astype(bool), 1.0, -1.0)
    theta = newton_logistic(x, y, 0.005)
    got = np.array([model.intercept] + [model.weights[f] for f in FEATURES])
    for g, e in zip(got, theta):
        assert abs(g - e) <= max(1e-3 * abs(e), 1e-4), (got, theta)


def test_evaluation_counts_add_up(spark, sf01):
    df = MQ.evaluate_fraud_model(spark, sf01).collect()
    labelled = spark.read.parquet(f"{sf01}/labelled_txns.parquet").where(F.col("is_fraud").isNotNull()).count()
    assert len(df) == 6
    for r in df:
        assert r.tp + r.fp + r.tn + r.fn == labelled


def test_statistics_round_trip(spark, stats, scratch):
    stats.save(spark, f"{scratch}/stats")
    back = FeatureStats.load(spark, f"{scratch}/stats")
    assert back.numeric == stats.numeric
    assert back.category_counts == stats.category_counts
    assert sorted(back.vocabulary.collect()) == sorted(stats.vocabulary.collect())


def test_mllib_model_matches_its_coefficients(spark, sf01, labelled, stats):
    from ledgerlens.operators.scoring import flag_of, score_with_mllib
    from ledgerlens.operators.training import as_linear_model, fit_logistic

    fitted = fit_logistic(labelled, stats)
    linear = as_linear_model(fitted)
    store = spark.read.parquet(f"{sf01}/txn_store.parquet")
    prepared = fitted_features(store, stats, ["transaction_id"])
    by_mllib = {r.transaction_id: r.is_fraudulent for r in score_with_mllib(prepared, fitted, ["transaction_id"]).collect()}
    by_weights = prepared.select("transaction_id", linear.margin().alias("m"), flag_of(linear.margin()).alias("f")).collect()
    for r in by_weights:
        if abs(r.m) > 1e-9:
            assert by_mllib[r.transaction_id] == r.f


def test_select_features_sorts_roles_by_type(spark, sf01):
    from ledgerlens.operators.features import select_features

    kept, numeric, categorical, passed = select_features(spark.read.parquet(f"{sf01}/txn_store.parquet").drop("text", "is_fraudulent"))
    assert sorted(numeric) == sorted(NUMERIC_FEATURES)
    assert sorted(categorical) == sorted(CATEGORICAL_FEATURES)
    assert sorted(passed) == sorted(BOOLEAN_FEATURES)
    assert len(kept.columns) == 15


def test_train_and_score_uses_its_own_weights(spark, sf01, labelled, stats):
    from ledgerlens.operators import topic as T

    model = train_logistic(labelled, stats)
    rows = T.decoded(spark.read.parquet(f"{sf01}/txn_messages.parquet"))
    expected = {
        (r.partition, r.offset): r.m
        for r in fitted_features(rows, stats, ["partition", "offset"]).select("partition", "offset", model.margin().alias("m")).collect()
    }
    got = MQ.train_and_score_messages(spark, sf01).collect()
    assert len(got) == len(expected)
    for r in got:
        assert r.margin == pytest.approx(expected[(r.partition, r.offset)], abs=1e-6)
        assert r.is_fraudulent == (r.margin > 0)


def test_ranking_quality_matches_all_pairs(spark, sf001):
    from ledgerlens.operators.evaluation import ranking_quality
    from ledgerlens.operators.features import FeatureStats
    from ledgerlens.operators.scoring import LinearModel, score_fitted

    labelled = spark.read.parquet(f"{sf001}/labelled_txns.parquet").where("is_fraud is not null")
    stats = FeatureStats.fit(labelled)
    # Made-up models: the first gives many equal margins, the last none that are finite.
    models = [
        LinearModel(1, "ties", 0.5, {"card_present": 1.0}), LinearModel(2, "amount", 0.0, {"amount": 1.0}), LinearModel(3, "broken", float("inf"), {}),
    ]
    scored = score_fitted(labelled, models, stats, ["is_fraud"]).where("is_fraudulent is not null").collect()
    got = {r.model_name: r for r in ranking_quality(labelled, models, stats).collect()}
    for name in ("ties", "amount"):
        fraud = [r.margin for r in scored if r.model_name == name and r.is_fraud]
        other = [r.margin for r in scored if r.model_name == name and not r.is_fraud]
        won = sum((f > o) + (f == o) / 2 for f in fraud for o in other)
        assert fraud and abs(got[name].auc - won / (len(fraud) * len(other))) < 1e-12
        assert got[name].test_rows == labelled.count()
    assert got["broken"].auc is None and got["broken"].fraud_rows == got["ties"].fraud_rows
