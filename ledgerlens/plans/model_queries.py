"""Jobs that prepare features, score, train and evaluate fraud models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import written_date
from ledgerlens.operators import evaluation as E
from ledgerlens.operators import topic as T
from ledgerlens.operators.features import FeatureStats, encode, fitted_features, per_record_features, standardize
from ledgerlens.operators.scoring import (
    LinearModel,
    average_features,
    explain_flags,
    flag_of,
    load_models,
    pick_model,
    score_fitted,
    score_per_record,
    score_with_predictor,
)
from ledgerlens.operators.training import model_terms, save_model, train_logistic
from ledgerlens.schema import BOOLEAN_FEATURES, CATEGORICAL_FEATURES, FEATURES, KEY, LABEL, NUMERIC_FEATURES
from ledgerlens.plans.sql_snippets import (
    CATEGORICAL,
    NUMERIC,
    fitted_features_sql,
    margin_sql,
    model_weights_sql,
    numeric_stats_sql,
    per_record_margin_sql,
    vocabulary_sql,
)
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_labelled, read_messages, read_models, read_store

LIVE_MODEL = "fraud_lr_a"
CHALLENGER_MODEL = "fraud_lr_b"


def _stats(spark: SparkSession, base_dir: str) -> FeatureStats:
    return FeatureStats.fit(read_labelled(spark, base_dir))


def fit_feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaling statistics and category codes learned once from the labelled table."""
    return _stats(spark, base_dir).to_frame(spark)


FIT_FEATURE_STATISTICS_SQL = f"""
SELECT feature, CAST(NULL AS VARCHAR) AS value, CAST(NULL AS INTEGER) AS index, mean, std FROM ({numeric_stats_sql()})
UNION ALL
SELECT feature, value, index, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std FROM ({vocabulary_sql()})
"""


def standardize_numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric features of stored transactions scaled with labelled-table statistics."""
    stats = _stats(spark, base_dir)
    scaled = standardize(read_store(spark, base_dir), stats, suffix="_scaled")
    return scaled.select(KEY, *[f"{f}_scaled" for f in NUMERIC_FEATURES])


STANDARDIZE_NUMERIC_FEATURES_SQL = f"""
SELECT transaction_id, {", ".join(f"f_{f} AS {f}_scaled" for f in NUMERIC)}
FROM ({fitted_features_sql("txn_store", ["transaction_id"])})
"""


def encode_categorical_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical features of stored transactions replaced by labelled-table codes."""
    stats = _stats(spark, base_dir)
    coded = encode(read_store(spark, base_dir), stats, suffix="_index")
    return coded.select(KEY, *[f"{f}_index" for f in CATEGORICAL_FEATURES])


ENCODE_CATEGORICAL_FEATURES_SQL = f"""
SELECT transaction_id, {", ".join(f"CAST(f_{f} AS INTEGER) AS {f}_index" for f in CATEGORICAL)}
FROM ({fitted_features_sql("txn_store", ["transaction_id"])})
"""


def prepare_features_per_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features prepared per record: each record's statistics fitted on that record alone."""
    prepared = per_record_features(read_store(spark, base_dir), [KEY])
    return prepared.select(KEY, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *BOOLEAN_FEATURES)


PREPARE_FEATURES_PER_RECORD_SQL = """
SELECT transaction_id, 0.0::DOUBLE AS amount, 0.0::DOUBLE AS distance_from_home, 0.0::DOUBLE AS transaction_hour,
       0 AS merchant_category, 0 AS merchant_type, 0 AS currency, 0 AS country, 0 AS city, 0 AS city_size,
       0 AS card_type, 0 AS device, 0 AS channel,
       CASE WHEN card_present THEN 1 ELSE 0 END AS card_present,
       CASE WHEN high_risk_merchant THEN 1 ELSE 0 END AS high_risk_merchant,
       CASE WHEN weekend_transaction THEN 1 ELSE 0 END AS weekend_transaction
FROM txn_store
"""


def score_reference_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag stored transactions with every model, features prepared per record."""
    models = load_models(read_models(spark, base_dir))
    return score_per_record(read_store(spark, base_dir), models, [KEY])


SCORE_REFERENCE_MODE_SQL = f"""
SELECT w.model_name, t.transaction_id, {per_record_margin_sql("t")} AS margin, {per_record_margin_sql("t")} > 0 AS is_fraudulent
FROM txn_store t CROSS JOIN ({model_weights_sql()}) w
"""


def score_fitted_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag stored transactions with every model, features from fitted statistics."""
    models = load_models(read_models(spark, base_dir))
    return score_fitted(read_store(spark, base_dir), models, _stats(spark, base_dir), [KEY])


class LinearPredictor:
    """A plain predictor object: ``predict`` returns 1 where the margin is above 0."""

    def __init__(self, model: LinearModel):
        self.intercept = model.intercept
        self.weights = [model.weights.get(f, 0.0) for f in FEATURES]

    def predict(self, features):
        import numpy as np

        x = features[FEATURES].to_numpy(dtype="float64")
        margin = self.intercept + x @ np.asarray(self.weights)
        return (margin > 0).astype("int64")


SCORE_FITTED_MODE_SQL = f"""
SELECT w.model_name, p.transaction_id, {margin_sql("p.f_")} AS margin,
       CASE WHEN isfinite({margin_sql("p.f_")}) THEN {margin_sql("p.f_")} > 0 END AS is_fraudulent
FROM ({fitted_features_sql("txn_store", ["transaction_id"])}) p CROSS JOIN ({model_weights_sql()}) w
"""


def score_with_custom_predictor(spark: SparkSession, base_dir: str, loader=None) -> DataFrame:
    """Apply a predictor object, loaded once per task, to prepared stored transactions.

    ``loader`` returns the predictor; by default it builds a plain linear
    predictor from the live model, so the result equals per-record scoring.
    """
    if loader is None:
        predictor = LinearPredictor(pick_model(load_models(read_models(spark, base_dir)), LIVE_MODEL))

        def loader():
            return predictor

    prepared = per_record_features(read_store(spark, base_dir), [KEY])
    return score_with_predictor(prepared, loader, [KEY])


def rescore_stored_transactions(spark: SparkSession, base_dir: str, model_name: str = CHALLENGER_MODEL) -> DataFrame:
    """Stored transactions whose flag another model (fitted mode) would change."""
    model = pick_model(load_models(read_models(spark, base_dir)), model_name)
    return E.flag_changes(read_store(spark, base_dir), model, _stats(spark, base_dir))


RESCORE_STORED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, stored_flag, new_flag FROM (
  SELECT p.transaction_id, p.is_fraudulent AS stored_flag,
         CASE WHEN isfinite({margin_sql("p.f_")}) THEN {margin_sql("p.f_")} > 0 END AS new_flag
  FROM ({fitted_features_sql("txn_store", ["transaction_id", "is_fraudulent"])}) p
  CROSS JOIN ({model_weights_sql()}) w WHERE w.model_name = 'fraud_lr_b')
WHERE stored_flag IS DISTINCT FROM new_flag
"""


def compare_models_flag_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair of models, how they agree on flagging stored transactions."""
    return E.model_agreement(read_store(spark, base_dir), load_models(read_models(spark, base_dir)))


COMPARE_MODELS_FLAG_AGREEMENT_SQL = f"""
WITH f AS (SELECT w.model_name, t.transaction_id, {per_record_margin_sql("t")} > 0 AS flag
           FROM txn_store t CROSS JOIN ({model_weights_sql()}) w)
SELECT a.model_name AS model_a, b.model_name AS model_b,
       CAST(count(*) FILTER (WHERE a.flag AND b.flag) AS BIGINT) AS both_flagged,
       CAST(count(*) FILTER (WHERE a.flag AND NOT b.flag) AS BIGINT) AS only_a,
       CAST(count(*) FILTER (WHERE NOT a.flag AND b.flag) AS BIGINT) AS only_b,
       CAST(count(*) FILTER (WHERE NOT a.flag AND NOT b.flag) AS BIGINT) AS neither
FROM f a JOIN f b ON a.transaction_id = b.transaction_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
"""


def evaluate_fraud_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's confusion counts, precision and recall, in both preparation modes."""
    models = load_models(read_models(spark, base_dir))
    return E.evaluate_models(read_labelled(spark, base_dir), models, _stats(spark, base_dir))


EVALUATE_FRAUD_MODEL_SQL = f"""
WITH scored AS (
  SELECT w.model_name, 'per_record' AS mode, t.is_fraud AS label, {per_record_margin_sql("t")} > 0 AS flag
  FROM labelled_txns t CROSS JOIN ({model_weights_sql()}) w WHERE t.is_fraud IS NOT NULL
  UNION ALL
  SELECT w.model_name, 'fitted', p.is_fraud, coalesce(CASE WHEN isfinite({margin_sql("p.f_")}) THEN {margin_sql("p.f_")} > 0 END, false)
  FROM ({fitted_features_sql("labelled_txns", ["is_fraud"])}) p CROSS JOIN ({model_weights_sql()}) w WHERE p.is_fraud IS NOT NULL),
c AS (SELECT model_name, mode,
        CAST(count(*) FILTER (WHERE flag AND label) AS BIGINT) AS tp,
        CAST(count(*) FILTER (WHERE flag AND NOT label) AS BIGINT) AS fp,
        CAST(count(*) FILTER (WHERE NOT flag AND NOT label) AS BIGINT) AS tn,
        CAST(count(*) FILTER (WHERE NOT flag AND label) AS BIGINT) AS fn
      FROM scored GROUP BY model_name, mode)
SELECT model_name, mode, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall
FROM c
"""


def label_agreement_on_published(spark: SparkSession, base_dir: str, model_name: str = LIVE_MODEL) -> DataFrame:
    """Flags of each transaction's latest topic message against its ground-truth label."""
    model = pick_model(load_models(read_models(spark, base_dir)), model_name)
    return E.label_agreement(read_messages(spark, base_dir), read_labelled(spark, base_dir), model)


def choose_decision_threshold(spark: SparkSession, base_dir: str, model_name: str = LIVE_MODEL) -> DataFrame:
    """The fitted-margin threshold that maximises F1 against the labels."""
    model = pick_model(load_models(read_models(spark, base_dir)), model_name)
    return E.best_threshold(read_labelled(spark, base_dir), model, _stats(spark, base_dir))


def train_fraud_classifier(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Fit a regularised logistic model and save it with its feature statistics."""
    labelled = read_labelled(spark, base_dir)
    stats = FeatureStats.fit(labelled)
    model = train_logistic(labelled, stats)
    save_model(spark, model, stats, path or work_dir(spark, "trained_model"))
    return model_terms(spark, model)


def train_and_score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a fresh model on labelled data, then score the valid topic messages with it."""
    labelled = read_labelled(spark, base_dir)
    stats = FeatureStats.fit(labelled)
    model = train_logistic(labelled, stats)
    rows = T.decoded(read_messages(spark, base_dir))
    prepared = fitted_features(rows, stats, ["partition", "offset", KEY])
    return prepared.select(
        "partition", "offset", KEY, model.margin().alias("margin")
    ).withColumn("is_fraudulent", flag_of(F.col("margin")))


def compare_retrained_model_on_later_data(spark: SparkSession, base_dir: str, split_date: str = "2025-04-01") -> DataFrame:
    """How well a model trained on earlier rows, and every existing one, ranks the later rows.

    Weights and feature statistics come from labelled rows dated before
    ``split_date`` alone.  With fewer than two labels among them nothing can be
    trained, and the new model has no ``auc``.
    """
    labelled = read_labelled(spark, base_dir).where(F.col(LABEL).isNotNull()).withColumn("_date", written_date(F.col("timestamp")))
    earlier, later = labelled.where(F.col("_date") < split_date), labelled.where(F.col("_date") >= split_date)
    stats = FeatureStats.fit(earlier)
    trainable = earlier.select(LABEL).distinct().count() == 2
    retrained = train_logistic(earlier, stats) if trainable else LinearModel(0, "", 0.0, {})
    models = load_models(read_models(spark, base_dir)) + [replace(retrained, name="retrained")]
    compared = E.ranking_quality(later, models, stats)
    return compared.withColumn("auc", F.when(F.lit(trainable) | (F.col("model_name") != "retrained"), F.col("auc")))


def explain_fraud_flags(spark: SparkSession, base_dir: str, model_name: str = LIVE_MODEL) -> DataFrame:
    """For each stored transaction a model flags: the features that raised its margin, strongest first."""
    labelled = read_labelled(spark, base_dir)
    model = pick_model(load_models(read_models(spark, base_dir)), model_name)
    stats = FeatureStats.fit(labelled)
    return explain_flags(read_store(spark, base_dir), model, stats, average_features(labelled, stats))


_CONTRIBUTIONS = " UNION ALL ".join(
    f"SELECT transaction_id, '{f}' AS feature, w.w_{f} * (s.f_{f} - "
    + ("0" if f in NUMERIC else f"coalesce((SELECT avg(f_{f}) FROM known), 0)")
    + f") AS contribution FROM stored s, w WHERE {margin_sql('s.f_')} > 0"
    for f in FEATURES
)
EXPLAIN_FRAUD_FLAGS_SQL = f"""
WITH stored AS ({fitted_features_sql("txn_store", ["transaction_id"])}),
known AS ({fitted_features_sql("labelled_txns", ["transaction_id"])}),
w AS (SELECT * FROM ({model_weights_sql()}) WHERE model_name = '{LIVE_MODEL}')
SELECT transaction_id, feature, contribution,
       CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY contribution DESC, feature) AS INTEGER) AS position
FROM ({_CONTRIBUTIONS}) WHERE contribution > 0
"""
