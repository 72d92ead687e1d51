"""Model evaluation: confusion counts, model agreement and decision thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import topic as T
from ledgerlens.operators.features import FeatureStats, fitted_features
from ledgerlens.operators.ordering import running_totals
from ledgerlens.operators.scoring import LinearModel, flag_of, per_record_margin, score_fitted, score_per_record, score_prepared
from ledgerlens.schema import KEY, LABEL


def _confusion(flag: Column, label: Column) -> list[Column]:
    f = F.coalesce(flag, F.lit(False))
    return [
        F.count(F.when(f & label, F.lit(1))).alias("tp"),
        F.count(F.when(f & ~label, F.lit(1))).alias("fp"),
        F.count(F.when(~f & ~label, F.lit(1))).alias("tn"),
        F.count(F.when(~f & label, F.lit(1))).alias("fn"),
    ]


def _ratios(df: DataFrame) -> DataFrame:
    def ratio(num: str, other: str) -> Column:
        den = F.col(num) + F.col(other)
        return F.when(den > 0, F.col(num).cast("double") / den.cast("double"))

    return df.withColumn("precision", ratio("tp", "fp")).withColumn("recall", ratio("tp", "fn"))


def evaluate_models(labelled: DataFrame, models: list[LinearModel], stats: FeatureStats) -> DataFrame:
    """Confusion counts, precision and recall per model and preparation mode."""
    rows = labelled.where(F.col(LABEL).isNotNull())
    keep = [LABEL]
    per_record = score_per_record(rows, models, keep).withColumn("mode", F.lit("per_record"))
    fitted = score_fitted(rows, models, stats, keep).withColumn("mode", F.lit("fitted"))
    scored = per_record.unionByName(fitted)
    agg = scored.groupBy("model_name", "mode").agg(*_confusion(F.col("is_fraudulent"), F.col(LABEL)))
    return _ratios(agg)


def model_agreement(store: DataFrame, models: list[LinearModel]) -> DataFrame:
    """For each pair of models (by name), how many stored rows each pair flags."""
    names = sorted(m.name for m in models)
    by_name = {m.name: m for m in models}
    # Flags of all models side by side, computed in one projection.
    wide = store.select(*[flag_of(per_record_margin(by_name[n])).alias(n) for n in names])
    pairs = []
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            pairs.append(F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(a).alias("fa"), F.col(b).alias("fb")))
    if not pairs:
        return store.sparkSession.createDataFrame(
            [], "model_a string, model_b string, both_flagged bigint, only_a bigint, only_b bigint, neither bigint"
        )
    exploded = wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    fa, fb = F.coalesce(F.col("fa"), F.lit(False)), F.coalesce(F.col("fb"), F.lit(False))
    return exploded.groupBy("model_a", "model_b").agg(
        F.count(F.when(fa & fb, F.lit(1))).alias("both_flagged"),
        F.count(F.when(fa & ~fb, F.lit(1))).alias("only_a"),
        F.count(F.when(~fa & fb, F.lit(1))).alias("only_b"),
        F.count(F.when(~fa & ~fb, F.lit(1))).alias("neither"),
    )


def label_agreement(messages: DataFrame, labelled: DataFrame, model: LinearModel) -> DataFrame:
    """Latest-message flags per transaction against consistent ground-truth labels."""
    scored = T.score_messages(T.decoded(messages), model)
    order = F.struct("message_time", "partition", "offset")
    predicted = scored.groupBy(KEY).agg(F.max_by(F.col("is_fraudulent"), order).alias("prediction"))
    labels = (
        labelled.where(F.col(KEY).isNotNull() & F.col(LABEL).isNotNull())
        .groupBy(KEY)
        .agg(F.min(F.col(LABEL).cast("int")).alias("_lo"), F.max(F.col(LABEL).cast("int")).alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select(KEY, (F.col("_lo") == 1).alias("label"))
    )
    joined = predicted.join(labels, on=KEY, how="inner")
    agg = joined.agg(F.count(F.lit(1)).alias("matched"), *_confusion(F.col("prediction"), F.col("label")))
    return _ratios(agg)


def best_threshold(labelled: DataFrame, model: LinearModel, stats: FeatureStats) -> DataFrame:
    """The margin threshold with the highest F1 (ties to the largest threshold).

    Margins are grouped into distinct values with their positive and
    negative counts; flagged counts at each candidate are running totals in
    descending margin order, computed without a single-task window.
    """
    rows = labelled.where(F.col(LABEL).isNotNull())
    prepared = fitted_features(rows, stats, [LABEL])
    margin = model.margin()
    scored = prepared.select(margin.alias("margin"), F.col(LABEL).alias("label"))
    scored = scored.where(~F.isnan("margin") & (F.abs(F.col("margin")) != F.lit(float("inf"))))
    per_margin = scored.groupBy("margin").agg(
        F.count(F.when(F.col("label"), F.lit(1))).alias("pos"),
        F.count(F.when(~F.col("label"), F.lit(1))).alias("neg"),
    )
    positives = scored.agg(F.count(F.when(F.col("label"), F.lit(1)))).scalar()
    cum = running_totals(per_margin, [F.col("margin").desc()], ["margin"], ["pos", "neg"])
    cand = cum.select(
        F.col("margin").alias("threshold"),
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        (positives - F.col("cum_pos")).alias("fn"),
    ).withColumn("f1", (2 * F.col("tp")).cast("double") / (2 * F.col("tp") + F.col("fp") + F.col("fn")).cast("double"))
    best = cand.agg(F.max(F.struct("f1", "threshold", "tp", "fp", "fn")).alias("b"))
    out = best.select(
        F.col("b.threshold").alias("threshold"),
        F.col("b.f1").alias("f1"),
        F.col("b.tp").cast("bigint").alias("tp"),
        F.col("b.fp").cast("bigint").alias("fp"),
        F.col("b.fn").cast("bigint").alias("fn"),
    )
    has_pos = positives > 0
    return out.select(*[F.when(has_pos, F.col(c)).alias(c) for c in out.columns])


def ranking_quality(test: DataFrame, models: list[LinearModel], stats: FeatureStats) -> DataFrame:
    """Per model: ``test_rows``, ``fraud_rows`` and ``auc`` over rows with a label.

    ``auc`` is the share of pairs of a fraud and another row in which the fraud
    row has the higher margin; equal margins count half.  Rows without a finite
    margin are in no pair, and without pairs it is NULL.  Rows are counted per
    margin first, and running totals replace the pairs.
    """
    scored = score_prepared(fitted_features(test, stats, [LABEL]), models, [LABEL])
    per_model = scored.groupBy("model_name").agg(F.count("*").alias("test_rows"), F.count(F.when(F.col(LABEL), 1)).alias("fraud_rows"))
    per_margin = scored.where("is_fraudulent is not null").groupBy("model_name", "margin").agg(
        F.count(F.when(F.col(LABEL), 1)).alias("pos"), F.count(F.when(~F.col(LABEL), 1)).alias("neg")
    )
    ranked = running_totals(per_margin, [F.col("model_name"), F.col("margin")], ["model_name", "margin"], ["neg"])
    # Twice the pairs won, counting the other rows of earlier models too; these are taken off below.
    won = F.sum(F.col("pos").cast("decimal(18,0)") * (2 * F.col("cum_neg") - F.col("neg")).cast("decimal(19,0)"))
    sums = ranked.groupBy("model_name").agg(
        won.alias("won"), F.sum("pos").cast("decimal(18,0)").alias("pos"), F.sum("neg").cast("decimal(18,0)").alias("neg"), F.max("cum_neg").alias("through")
    )
    own = F.col("won") - 2 * F.col("pos") * (F.col("through") - F.col("neg"))
    pairs = F.col("pos") * F.col("neg")
    auc = F.when(pairs > 0, own.cast("double") / (2 * pairs).cast("double"))
    names = test.sparkSession.createDataFrame([(m.name,) for m in models], "model_name string")
    counted = names.join(per_model, "model_name", "left").join(sums.select("model_name", auc.alias("auc")), "model_name", "left")
    return counted.select("model_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("test_rows", "fraud_rows")], "auc")


def flag_changes(store: DataFrame, model: LinearModel, stats: FeatureStats) -> DataFrame:
    """Stored rows whose stored flag differs from ``model``'s fitted flag (NULLs as values)."""
    prepared = fitted_features(store, stats, [KEY, "is_fraudulent"])
    scored = prepared.select(
        KEY, F.col("is_fraudulent").alias("stored_flag"), flag_of(model.margin()).alias("new_flag")
    )
    return scored.where(~F.col("stored_flag").eqNullSafe(F.col("new_flag")))


def manual_overrides(entries: DataFrame, store: DataFrame) -> DataFrame:
    """Entries naming a stored transaction, with the stored and entered flags."""
    e = entries.where(F.col(KEY).isNotNull()).select("entry_id", KEY, F.col("is_fraudulent").alias("entered_flag"))
    s = store.select(KEY, F.col("is_fraudulent").alias("stored_flag"))
    joined = e.join(s, on=KEY, how="inner")
    return joined.select(
        "entry_id", KEY, "stored_flag", "entered_flag", (~F.col("stored_flag").eqNullSafe(F.col("entered_flag"))).alias("changed")
    )
