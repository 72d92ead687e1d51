"""Training a regularised logistic fraud model with Spark MLlib.

The objective is the mean logistic loss over labelled rows plus
``l2 x sum(w^2)`` with the intercept unpenalised.  MLlib's penalty is
``regParam / 2 x sum(w^2)`` on unstandardised coefficients when
``standardization`` is off, so ``regParam = 2 x l2``.  Features are the 15
prepared in fitted mode, with statistics from the whole labelled table.
The optimisation is distributed: every iteration aggregates gradients with
``treeAggregate`` across partitions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.features import FeatureStats, fitted_features
from ledgerlens.operators.scoring import LinearModel
from ledgerlens.schema import FEATURE_ROLES, FEATURES, LABEL


def fit_logistic(
    labelled: DataFrame, stats: FeatureStats, l2: float = 0.005, max_iter: int = 500, tol: float = 1e-12
):
    """Fit MLlib's logistic regression on rows with a non-null label (repeats counted)."""
    rows = labelled.where(F.col(LABEL).isNotNull())
    prepared = fitted_features(rows, stats, [LABEL])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        prepared.select(*[F.col(f).cast("double").alias(f) for f in FEATURES], F.col(LABEL).cast("double").alias("label"))
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=2.0 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    return lr.fit(assembled)


def as_linear_model(fitted, name: str = "trained", model_id: int = 0) -> LinearModel:
    """The intercept and weights of a fitted MLlib logistic model as a ``LinearModel``."""
    weights = dict(zip(FEATURES, (float(w) for w in fitted.coefficients.toArray())))
    return LinearModel(model_id=model_id, name=name, intercept=float(fitted.intercept), weights=weights)


def train_logistic(
    labelled: DataFrame, stats: FeatureStats, l2: float = 0.005, max_iter: int = 500, tol: float = 1e-12
) -> LinearModel:
    """Fit intercept and weights on rows with a non-null label (repeats counted)."""
    return as_linear_model(fit_logistic(labelled, stats, l2, max_iter, tol))


def model_terms(spark: SparkSession, model: LinearModel) -> DataFrame:
    """The model's terms in the model table's layout: feature, role, weight."""
    rows = [("intercept", "intercept", model.intercept)] + [
        (f, FEATURE_ROLES[f], model.weights.get(f, 0.0)) for f in FEATURES
    ]
    return spark.createDataFrame(rows, "feature string, role string, weight double")


def save_model(spark: SparkSession, model: LinearModel, stats: FeatureStats, path: str) -> None:
    """Save the weights (model table layout) together with the fitted statistics."""
    terms = model_terms(spark, model).select(
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        F.lit(model.name).alias("model_name"),
        "feature",
        "role",
        "weight",
    )
    terms.write.mode("errorifexists").parquet(f"{path}/weights")
    stats.save(spark, f"{path}/statistics")
