"""Model feature preparation in two modes.

``per_record`` fits a scaler and a label encoder on each one-row record, as
a scorer that prepares every message on its own does: every numeric feature
becomes 0.0 and every categorical feature 0, so only the three booleans
reach the model.

``fitted`` learns the statistics once from the labelled table: the mean and
population standard deviation of each numeric feature (a zero deviation
counts as 1), and for each categorical feature the code of every distinct
value in ascending code-point order.  A NULL number scales to 0.0, and a
NULL or unseen category takes the code one past the last.  Statistics are
never refitted per batch, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schema import BOOLEAN_FEATURES, CATEGORICAL_FEATURES, NON_FEATURE_FIELDS, NUMERIC_FEATURES
from ledgerlens.session import written

STATS_COLUMNS = ["feature", "value", "index", "mean", "std"]


def boolean_value(c: Column) -> Column:
    """1 for true, 0 for false or NULL."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def per_record_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Features prepared as if fitted on each record alone.

    Numeric features become 0.0, categorical ones 0 and booleans 1/0, under
    their own names; ``keep`` columns are carried through first.
    """
    keep = keep or []
    return df.select(
        *keep,
        *[F.lit(0.0).alias(f) for f in NUMERIC_FEATURES],
        *[F.lit(0).alias(f) for f in CATEGORICAL_FEATURES],
        *[boolean_value(F.col(f)).alias(f) for f in BOOLEAN_FEATURES],
    )


def _vocabulary(labelled: DataFrame) -> DataFrame:
    """(feature, value, index) for every distinct non-null categorical value."""
    pairs = labelled.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in CATEGORICAL_FEATURES])
        ).alias("p")
    ).select("p.feature", "p.value")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    # Ranked within a feature; the window holds one feature's vocabulary, not its rows.
    order = Window.partitionBy("feature").orderBy("value")
    return distinct.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


@dataclass
class FeatureStats:
    """Fitted statistics: numeric (mean, std) and categorical vocabularies."""

    numeric: dict[str, tuple[float, float]]
    category_counts: dict[str, int]
    vocabulary: DataFrame
    _frame: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def fit(cls, labelled: DataFrame) -> "FeatureStats":
        """Fit on every row of ``labelled`` (repeats included)."""
        aggs = []
        for f in NUMERIC_FEATURES:
            x = F.col(f).cast("double")
            aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std")]
        row = labelled.agg(*aggs).first()
        numeric = {}
        for f in NUMERIC_FEATURES:
            mean, std = row[f"{f}__mean"], row[f"{f}__std"]
            if mean is None:
                mean, std = 0.0, 1.0
            if std is None or std == 0.0:
                std = 1.0
            numeric[f] = (float(mean), float(std))
        # Fitted once: every encoding join reads the same files, by whose size Spark chooses how to join.
        vocabulary = written(_vocabulary(labelled), "vocabulary")
        counts = {r["feature"]: int(r["n"]) for r in vocabulary.groupBy("feature").agg(F.count("*").alias("n")).collect()}
        return cls(numeric=numeric, category_counts={f: counts.get(f, 0) for f in CATEGORICAL_FEATURES}, vocabulary=vocabulary)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The statistics as one table: (feature, value, index, mean, std)."""
        numeric = spark.createDataFrame(
            [(f, None, None, m, s) for f, (m, s) in self.numeric.items()],
            "feature string, value string, index int, mean double, std double",
        )
        categorical = self.vocabulary.select(
            "feature", "value", "index", F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std")
        )
        return numeric.unionByName(categorical)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to ``path`` (parquet); the folder must not exist yet."""
        self.to_frame(spark).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStats":
        frame = spark.read.parquet(path)
        numeric_rows = frame.where(F.col("mean").isNotNull()).collect()
        numeric = {r["feature"]: (float(r["mean"]), float(r["std"])) for r in numeric_rows}
        vocabulary = frame.where(F.col("index").isNotNull()).select("feature", "value", "index")
        counts = {r["feature"]: int(r["n"]) for r in vocabulary.groupBy("feature").agg(F.count("*").alias("n")).collect()}
        return cls(numeric=numeric, category_counts={f: counts.get(f, 0) for f in CATEGORICAL_FEATURES}, vocabulary=vocabulary)


def scaled(c: Column, mean: float, std: float) -> Column:
    """(x - mean) / std, with NULL scaling to 0.0."""
    return F.coalesce((c.cast("double") - F.lit(mean)) / F.lit(std), F.lit(0.0))


def standardize(df: DataFrame, stats: FeatureStats, suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) each numeric feature by its scaled value."""
    out = df
    for f in NUMERIC_FEATURES:
        mean, std = stats.numeric[f]
        out = out.withColumn(f + suffix, scaled(F.col(f), mean, std))
    return out


def encode(df: DataFrame, stats: FeatureStats, suffix: str = "") -> DataFrame:
    """Add (or replace, with no ``suffix``) each categorical feature by its code.

    Each feature is looked up in its vocabulary with a left join.  The
    vocabulary grows with the number of distinct values, not with the data.
    """
    out = df
    for i, f in enumerate(CATEGORICAL_FEATURES):
        key, code = f"_vk{i}", f"_vc{i}"
        vocab = stats.vocabulary.where(F.col("feature") == F.lit(f)).select(
            F.col("value").alias(key), F.col("index").alias(code)
        )
        out = out.join(vocab, out[f] == vocab[key], "left")
        unseen = F.lit(stats.category_counts[f])
        out = out.withColumn(f + suffix, F.coalesce(F.col(code), unseen).cast("int")).drop(key, code)
    return out


def fitted_features(df: DataFrame, stats: FeatureStats, keep: list[str] | None = None) -> DataFrame:
    """Features prepared with fitted statistics, under their own names."""
    keep = keep or []
    encoded = encode(df, stats, suffix="__code")
    return encoded.select(
        *keep,
        *[scaled(F.col(f), *stats.numeric[f]).alias(f) for f in NUMERIC_FEATURES],
        *[F.col(f + "__code").alias(f) for f in CATEGORICAL_FEATURES],
        *[boolean_value(F.col(f)).alias(f) for f in BOOLEAN_FEATURES],
    )


def with_fitted_features(df: DataFrame, stats: FeatureStats, prefix: str = "_f_") -> DataFrame:
    """Add the 15 prepared features as ``<prefix><feature>`` columns, keeping all others."""
    encoded = encode(df, stats, suffix="__code")
    return encoded.select(
        *df.columns,
        *[scaled(F.col(f), *stats.numeric[f]).alias(prefix + f) for f in NUMERIC_FEATURES],
        *[F.col(f + "__code").alias(prefix + f) for f in CATEGORICAL_FEATURES],
        *[boolean_value(F.col(f)).alias(prefix + f) for f in BOOLEAN_FEATURES],
    )


def select_features(df: DataFrame) -> tuple[DataFrame, list[str], list[str], list[str]]:
    """Drop the non-feature fields present and sort the rest by role, from the schema.

    Returns the remaining frame and its numeric, string (categorical) and
    other (passed through, such as booleans) column names.
    """
    kept = df.drop(*[c for c in NON_FEATURE_FIELDS if c in df.columns])
    numeric, categorical, passed = [], [], []
    for f in kept.schema.fields:
        kind = f.dataType.typeName()
        if kind in ("integer", "long", "double", "float", "short", "byte", "decimal"):
            numeric.append(f.name)
        elif kind == "string":
            categorical.append(f.name)
        else:
            passed.append(f.name)
    return kept, numeric, categorical, passed
