"""Joining documents by the Jaccard similarity of their word shingles.

Documents with equal sets are one from the start.  Minwise signatures then say
which sets may be similar at all: sets that agree in a band of them fall into
one neighbourhood.  At a similarity of 0.8 a pair misses every band with a
probability below one in a hundred thousand.  Within a neighbourhood a
count-vector R-tree (see ``count_tree``) bounds each pair's overlap, and the
pairs that pass are verified on the whole sets.

A document's text moves to its neighbourhood once.  A large neighbourhood is
split into blocks, and documents already linked through others aren't compared
again, so a large group of near copies costs little more than its texts.

Defined results: a text that is NULL or has no words has an empty set and links
with nothing.  A text with fewer words than a shingle has its whole sequence as
the only member.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import LinkedRows, by_block, each_block, in_blocks
from ledgerlens.llm.bpe import pieces
from ledgerlens.llm.components import components
from ledgerlens.llm.count_tree import CountTree, group_counts
from ledgerlens.llm.runtime import written
from ledgerlens.llm.shingles import shingle_sets

#: Least Jaccard similarity of linked documents, in percent.
SIMILARITY = 80
BANDS = 30
BAND_ROWS = 5
#: Candidates verified at first; each further step takes four times as many.
FIRST_VERIFIED = 8
_SEED = 29

SET_SCHEMA = "doc_id long, n_shingles long, same_a long, same_b long, bands array<int>"


def signature_bands(sets: list[np.ndarray]) -> np.ndarray:
    """A hash for each band of each set's minwise signature; sets may not be empty."""
    random = np.random.default_rng(_SEED)
    members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    bands = np.zeros((len(sets), BANDS), dtype=np.uint32)
    for band in range(BANDS):
        for _ in range(BAND_ROWS):
            flip, factor = random.integers(1 << 32, size=2, dtype=np.uint32)
            least = np.minimum.reduceat((members ^ flip) * (factor | np.uint32(1)), starts)
            bands[:, band] = (bands[:, band] ^ least) * np.uint32(0x9E3779B1)
            bands[:, band] ^= bands[:, band] >> np.uint32(15)
    return bands.view(np.int32)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for piece in pieces(batch.column("text")):
            sets = shingle_sets(piece)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            bands = np.zeros((0, BANDS), dtype=np.int32)
            same = np.zeros((len(sets), 2), dtype=np.uint64)
            if len(full):
                bands = signature_bands([sets[i] for i in full])
                members, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                same[full, 0] = np.add.reduceat(members, starts)
                same[full, 1] = np.add.reduceat((members >> np.uint64(31)) * (members | np.uint64(1)), starts)
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            ids = batch.column("doc_id").slice(begin, len(piece))
            begin += len(piece)
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(sizes, pa.int64()), *(pa.array(same[:, i].view(np.int64)) for i in (0, 1)), pa.ListArray.from_arrays(offsets, bands.reshape(-1))],
                ["doc_id", "n_shingles", "same_a", "same_b", "bands"],
            )


def similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the ``others`` have a Jaccard similarity of at least ``percent`` with the set ``one``."""
    members, sizes = np.concatenate(others), np.array([len(s) for s in others])
    found = one[np.minimum(np.searchsorted(one, members), len(one) - 1)] == members
    shared = np.add.reduceat(found, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def link_similar(sets: list[np.ndarray], side: np.ndarray | None = None, percent: int = SIMILARITY) -> np.ndarray:
    """For each set, the first set it is linked with, directly or through others.

    With ``side``, only sets of different sides are compared.
    """
    tree, linked = CountTree(group_counts(sets)), LinkedRows(len(sets))
    for row in range(len(sets)):
        able = tree.may_overlap(row, percent)
        able = able[able > row] if side is None else able[side[able] > side[row]]
        step = FIRST_VERIFIED
        while len(able := linked.unlinked(row, able)):
            some, able = able[:step], able[step:]
            linked.link(row, some[similar(sets[row], [sets[i] for i in some], percent)])
            step *= 4
    return linked.root


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for block in each_block(batches):
        ids = block.column("doc_id").to_numpy()
        sets = [s for piece in pieces(block.column("text").combine_chunks()) for s in shingle_sets(piece)]
        side = block.column("side").to_numpy() if block.column("sides")[0].as_py() == 2 else None
        root = link_similar(sets, side, percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def similar_documents(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable by links between
    documents whose sets have a similarity of at least ``percent``.  Any
    ``percent`` from 80 up keeps the stated chance of missing a pair.
    """
    texts = docs.select("doc_id", "text")
    sets = written(texts.mapInArrow(_sets, SET_SCHEMA), "shingle-sets")
    full = sets.where("n_shingles > 0")
    same = ["n_shingles", "same_a", "same_b"]
    reps = written(full.groupBy(*same).agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands")), "distinct-sets")
    placed = reps.select("rep", F.posexplode("bands").alias("band", "bucket"))
    hubs = placed.groupBy("band", "bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("rows")).where("rows > 1")
    near = placed.join(hubs, ["band", "bucket"]).where("rep > hub").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    members = components(near).select(F.col("id").alias("doc_id"), F.col("component").alias("neighbourhood"))
    blocks = in_blocks(members, ["neighbourhood"], "doc_id").join(texts, "doc_id")
    links = written(by_block(blocks).mapInArrow(lambda x: _verified(x, percent), "a long, b long"), "similar-texts")
    groups = components(links).withColumnRenamed("id", "rep")
    classes = reps.drop("bands").join(groups, "rep", "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    joined = sets.drop("bands").join(classes, same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows are judged each by its own text, also where ids repeat.  Of rows with the
    same id and text one stays; of one id's different texts only copies go, and if
    they are copies of each other the first in order stays.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:
        ordered = docs.dropDuplicates(["doc_id", "text"]).orderBy(F.col("doc_id").asc_nulls_last(), "text")
        rows = written(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), percent)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)
