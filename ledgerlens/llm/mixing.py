"""Mixing sources to target weights by Pareto order sampling.

Each source is to supply a target number of words.  A source whose target is r
times its size gives every document floor(r) whole copies, which are certain.
The rest is a sample without replacement with unequal probabilities: a document
included with probability p gets the key ``(u / (1 - u)) / (p / (1 - p))`` for a
random u, and the documents with the smallest keys are taken until their words
fill the target.  The random number comes from the document's id, so a rerun
takes the same documents.

Nothing orders a whole source in one task: words are summed per range of keys,
and only the range where the target is reached is ordered row by row.

Defined results: a NULL text has no words; a NULL source is a source of its own,
ordered last; documents with equal ids are taken or left together.  A source
without words has target 0.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.runtime import written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights given in turn to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source supplies at most this many times its own words.
MOST_COPIES = 3
#: Ranges of keys whose words are summed to find where a target is reached.
KEY_RANGES = 1 << 16
SEED = 20_250


def word_count(text: Column | str) -> Column:
    """The number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _appeal(size: Column) -> Column:
    """Words of a document weighted by how readily it gets an extra copy: 1 / sqrt(size) a word.

    A long document weighs as much as many short ones, so its extra copies are
    rarer.  Rounded to whole numbers, whose sums don't depend on their order.
    """
    return F.round(F.sqrt(size.cast("double")) * 1000).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Per source: its ``source_size``, ``source_appeal`` and ``target``, from documents' ``source`` and ``size``.

    All words are shared out by weight.  A target stops at ``MOST_COPIES``
    times the source's size; what it leaves goes to the others by weight.  With
    sources ordered by the share at which they stop, each is compared with the
    share that remains once all before it have stopped.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(_appeal(F.col("size"))).alias("source_appeal"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * MOST_COPIES
    by_stop = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(most).over(before), F.lit(0))
    shares = sources.withColumn("weight", weight).withColumn("share", left / F.sum("weight").over(onwards))
    free = F.when(F.col("share") * F.col("weight") <= most, F.struct(most / F.col("weight"), F.col("share").alias("share")))
    shares = shares.withColumn("share", F.min(free).over(everyone)["share"])
    target = F.least(most.cast("double"), F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0)))
    return shares.select("source", "source_size", "source_appeal", target.alias("target"))


def _keyed(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with their source's row and the columns ``whole``, ``key`` and ``key_range``."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = docs.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    u = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    part = F.col("ratio") - F.col("whole")
    # The chance of an extra copy, scaled so that the expected words meet the target.
    chance = part * F.col("source_size") / F.greatest("source_appeal", F.lit(1)) / F.sqrt(F.greatest("size", F.lit(1)).cast("double")) * 1000
    key = F.when(F.col("chance") >= 1, 0.0).when(F.col("chance") > 0, u / (1 - u) * (1 - F.col("chance")) / F.col("chance"))
    return (
        joined.withColumn("ratio", ratio)
        .withColumn("whole", F.floor("ratio"))
        .withColumn("chance", chance)
        .withColumn("key", key)
        .withColumn("key_range", F.floor(F.col("key") / (1 + F.col("key")) * KEY_RANGES))
    )


def _cuts(keyed: DataFrame) -> DataFrame:
    """Per source with a part to sample: the key up to which documents get an extra copy."""
    extra = F.col("target") - F.col("whole") * F.col("source_size")
    ranges = keyed.where("key is not null").groupBy("source", "key_range").agg(F.sum("size").alias("words"), F.first(extra).alias("extra"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("key_range"))
    reached = ranges.withColumn("upto", running).where("upto > extra").groupBy("source")
    last = reached.agg(F.min_by(F.struct("key_range", (F.col("extra") - F.col("upto") + F.col("words")).alias("room")), "key_range").alias("last"))
    last = last.select(F.col("source").alias("_source"), F.col("last.key_range").alias("cut_range"), "last.room")
    inside = keyed.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("key_range") == F.col("cut_range")))
    # Ordered row by row, but only within one range of keys of a source.
    in_order = Window.partitionBy("source").orderBy("key", "doc_id")
    fits = F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("room")
    return (
        inside.withColumn("fits", fits)
        .groupBy("source", "cut_range")
        .agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("cut_key"))
        .withColumnRenamed("source", "_source")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and the number of ``copies`` the mix takes of each.

    Needs ``doc_id``, ``text`` and ``source``.  Columns of ``docs`` with one of
    the new names are replaced.
    """
    new = ["size", "source_size", "target", "copies"]
    sizes = written(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    sources = written(source_targets(sizes, weights), "source-targets")
    cuts = written(_cuts(_keyed(sizes, sources)), "sampling-cuts")
    # Names of the caller's other columns can't meet those used here: they travel in one struct.
    held = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in new]).alias("_doc"), "doc_id", "source", word_count("text").alias("size"))
    keyed = _keyed(held, sources).join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    taken = (F.col("key_range") < F.col("cut_range")) | ((F.col("key_range") == F.col("cut_range")) & (F.col("key") <= F.col("cut_key")))
    # Where a source runs out before its extra words are reached, all its documents are taken.
    extra = F.when(F.col("key").isNull(), 0).when(F.col("cut_range").isNull(), 1).when(taken, 1).otherwise(0)
    return keyed.select("_doc.*", "size", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """The mix itself: each document's row as many times as it is taken, with the columns of ``docs``."""
    copies = mix(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "source"), weights)
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).where("copies > 0").select("_row.*")
