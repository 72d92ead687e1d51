"""Scoring transactions with linear fraud models or a caller's predictor.

A linear model is read from the model table (one row per model and term)
and compiled into a Column: margin = intercept + sum of weight x prepared
feature value.  A transaction is flagged when its margin is strictly above
0; a margin that is not finite gives a NULL flag.  Scoring with several
models keeps one pass over the data: each row carries an array of
(model_name, margin) pairs that is exploded, so there is no join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import FeatureStats, fitted_features, per_record_features
from ledgerlens.schema import FEATURE_ROLES, FEATURES, KEY


@dataclass(frozen=True)
class LinearModel:
    """Intercept and per-feature weights of one linear classifier."""

    model_id: int
    name: str
    intercept: float
    weights: dict[str, float]

    def margin(self, prepared: dict[str, Column] | None = None) -> Column:
        """intercept + sum of weight x value over the 15 prepared feature columns."""
        total: Column = F.lit(self.intercept)
        for f in FEATURES:
            value = prepared[f] if prepared else F.col(f)
            total = total + F.lit(self.weights.get(f, 0.0)) * value.cast("double")
        return total


def load_models(models: DataFrame) -> list[LinearModel]:
    """Read every model of a model table (one row per model and term), ordered by model name."""
    grouped: dict[tuple[int, str], dict] = {}
    for r in models.select("model_id", "model_name", "feature", "role", "weight").collect():
        entry = grouped.setdefault((r["model_id"], r["model_name"]), {"intercept": 0.0, "weights": {}})
        if r["role"] == "intercept":
            entry["intercept"] = float(r["weight"])
        else:
            expected = FEATURE_ROLES.get(r["feature"])
            if expected is not None and expected != r["role"]:
                raise ValueError(f"feature {r['feature']} has role {r['role']}, expected {expected}")
            entry["weights"][r["feature"]] = float(r["weight"])
    out = [LinearModel(mid, name, e["intercept"], e["weights"]) for (mid, name), e in grouped.items()]
    return sorted(out, key=lambda m: m.name)


def pick_model(models: list[LinearModel], name: str) -> LinearModel:
    for m in models:
        if m.name == name:
            return m
    raise KeyError(f"no model named {name!r}")


def flag_of(margin: Column) -> Column:
    """margin > 0 strictly; NULL when the margin is NaN or infinite."""
    finite = ~F.isnan(margin) & (F.abs(margin) != F.lit(math.inf))
    return F.when(finite, margin > F.lit(0.0))


def score_prepared(prepared: DataFrame, models: list[LinearModel], keep: list[str]) -> DataFrame:
    """One row per model and input row: ``keep`` columns, model_name, margin, is_fraudulent."""
    pairs = F.array(*[F.struct(F.lit(m.name).alias("model_name"), m.margin().alias("margin")) for m in models])
    exploded = prepared.select(*keep, F.explode(pairs).alias("_s"))
    return exploded.select(
        F.col("_s.model_name").alias("model_name"),
        *keep,
        F.col("_s.margin").alias("margin"),
        flag_of(F.col("_s.margin")).alias("is_fraudulent"),
    )


def score_per_record(df: DataFrame, models: list[LinearModel], keep: list[str]) -> DataFrame:
    """Score with features prepared per record (each record fitted on itself)."""
    return score_prepared(per_record_features(df, keep), models, keep)


def score_fitted(df: DataFrame, models: list[LinearModel], stats: FeatureStats, keep: list[str]) -> DataFrame:
    """Score with features prepared from statistics fitted on the labelled table."""
    return score_prepared(fitted_features(df, stats, keep), models, keep)


def average_features(labelled: DataFrame, stats: FeatureStats) -> dict[str, float]:
    """The mean prepared value of every feature over the rows its statistics were fitted on.

    Scaled numbers average 0 by construction, and so does everything without rows.
    """
    counted = [f for f, role in FEATURE_ROLES.items() if role != "numeric"]
    row = fitted_features(labelled, stats).agg(*[F.avg(f).alias(f) for f in counted]).first()
    return {f: 0.0 for f in FEATURES} | {f: float(row[f] or 0.0) for f in counted}


def explain_flags(df: DataFrame, model: LinearModel, stats: FeatureStats, averages: dict[str, float]) -> DataFrame:
    """Why rows are flagged: the features that raised their margin above an average row's, strongest first.

    A feature contributes its weight times the distance of its prepared value
    from the average.  One row per flagged transaction and feature that
    contributes more than 0; equal contributions are in order of feature name.
    """
    prepared = fitted_features(df, stats, [KEY])

    def lowered(f: str) -> Column:
        return -(F.lit(model.weights.get(f, 0.0)) * (F.col(f).cast("double") - F.lit(averages[f])))

    # Sorted by how much each feature would lower the margin, so that the largest contribution comes first.
    parts = F.array(*[F.struct(lowered(f).alias("lowered"), F.lit(f).alias("feature")) for f in FEATURES])
    reasons = F.array_sort(F.filter(parts, lambda part: part["lowered"] < 0))
    ranked = prepared.where(flag_of(model.margin())).select(KEY, F.posexplode(reasons).alias("rank", "reason"))
    return ranked.select(
        KEY, "reason.feature", (-F.col("reason.lowered")).alias("contribution"), (F.col("rank") + 1).cast("int").alias("position")
    )


def per_record_margin(model: LinearModel) -> Column:
    """Margin of one model over raw transaction columns in per-record mode.

    Numeric and categorical features contribute 0, so this is the intercept
    plus the weights of the booleans that are true.
    """
    prepared = {f: F.lit(0.0) for f in FEATURES}
    for f, role in FEATURE_ROLES.items():
        if role == "boolean":
            prepared[f] = F.when(F.col(f), F.lit(1)).otherwise(F.lit(0))
    return model.margin(prepared)


def score_with_mllib(prepared: DataFrame, model, keep: list[str], features: list[str] = FEATURES) -> DataFrame:
    """Score prepared features with a fitted MLlib classification model.

    The features are assembled into a vector in ``features`` order and the
    model's ``prediction`` (a class index) becomes the flag: non-zero flags.
    """
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        prepared.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    )
    predicted = model.transform(assembled)
    return predicted.select(*keep, (F.col("prediction") != F.lit(0.0)).alias("is_fraudulent"))


def score_with_predictor(
    prepared: DataFrame,
    load_predictor: Callable[[], object],
    keep: list[str],
    features: list[str] = FEATURES,
) -> DataFrame:
    """Apply a caller-supplied classifier to prepared features, in Arrow batches.

    ``load_predictor`` is called once per task (not per row) and must return
    an object with ``predict(pandas.DataFrame) -> sequence``; a non-zero
    prediction flags the row.  The function must be picklable.
    """
    out_schema = ", ".join([f"{c} {prepared.schema[c].dataType.simpleString()}" for c in keep] + ["is_fraudulent boolean"])
    cols = keep + features

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predictor = load_predictor()
        for batch in batches:
            if batch.empty:
                continue
            pred = predictor.predict(batch[features])
            result = batch[keep].copy()
            result["is_fraudulent"] = np.asarray(pred).astype(bool)
            yield result

    return prepared.select(*cols).mapInPandas(run, out_schema)
