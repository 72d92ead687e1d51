"""Nearest neighbours by randomly rotated one-bit codes.

A unit vector, padded with zeros and rotated at random, keeps one bit a
component: its sign.  The inner product of a query with these signs, divided by
that of the vector with its own signs, estimates the cosine without bias, and
its error is bounded with high probability by the same correction scalar.  Only
vectors whose estimate plus error bound reaches the best matches known so far
are compared exactly, in double precision on the original vectors.

Queries and vectors are dealt into blocks, and each block of queries meets each
block of vectors in one group; it returns a few matches a query, whatever the
data.  Of equal vectors, only as many as could appear among the matches of one
query take part.

Defined results: vectors that are NULL, zero, or hold a NULL or non-finite
component are neither queries nor matches.  Ties go to the smaller id.  A query
with fewer candidates than asked for gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.runtime import written
from ledgerlens.llm.vectors import dimensions, matrix, same_vector, unit, usable

#: Bits of a code; vectors are padded to at least this length before they are rotated.
CODE_BITS = 256
#: Standard deviations of the estimate's error that its bound allows for.
ERROR_BOUND = 3.0
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
#: Queries estimated against a block at once.
CHUNK_QUERIES = 256
SEED = 13


def rotation(size: int, bits: int = CODE_BITS) -> np.ndarray:
    """The first ``size`` rows of a random rotation in as many dimensions as the code has bits."""
    square = np.random.default_rng(SEED).standard_normal((max(size, bits), max(size, bits)))
    return np.linalg.qr(square)[0][:size]


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of rotated unit vectors, and each vector's inner product with its own signs."""
    turned = units @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, fit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of unit queries with coded vectors, and each vector's error bound."""
    bits = turn.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    products = (queries @ turn).astype(np.float32) @ signs.T / np.sqrt(bits)
    error = ERROR_BOUND * np.sqrt(np.maximum(1 - fit**2, 0) / (bits - 1)) / fit
    return products / fit.astype(np.float32), error.astype(np.float32)


def _nearest(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, rough: np.ndarray, error: np.ndarray, k: int):
    """Positions and exact cosines of the ``k`` vectors nearest to one query."""
    rough = np.where(ids == own, -np.inf, rough)
    # The best estimates, compared exactly, set what the others must be able to reach.
    likely = np.argpartition(-rough, min(k, len(rough)) - 1)[:k]
    floor = np.einsum("ij,j->i", vectors[likely], query).min() if len(likely) == k else -np.inf
    able = np.union1d(np.flatnonzero(rough + error >= floor - 1e-6), likely)
    able = able[ids[able] != own]
    exact = np.einsum("ij,j->i", vectors[able], query)
    best = np.lexsort((ids[able], -exact))[:k]
    return able[best], exact[best]


def _search(queries: pa.Table, base: pa.Table, k: int, turn: np.ndarray) -> pa.Table:
    out: list[list] = [[], [], []]
    if queries.num_rows and base.num_rows:
        ids = base.column("vec_id").to_numpy()
        vectors, asked = unit(matrix(base.column("embedding"))), unit(matrix(queries.column("embedding")))
        codes, fit = encode(vectors, turn)
        for start in range(0, len(asked), CHUNK_QUERIES):
            rough, error = estimate(asked[start : start + CHUNK_QUERIES], codes, fit, turn)
            for query, own, row in zip(asked[start:], queries.column("vec_id").to_pylist()[start:], rough):
                at, score = _nearest(query, own, vectors, ids, row, error, k)
                out[0] += [own] * len(at)
                out[1] += ids[at].tolist()
                out[2] += score.tolist()
    return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` marks: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("asks"), *same_vector())
    good = written(good, "search-vectors")
    size = dimensions(good)
    copy = F.row_number().over(Window.partitionBy("same_a", "same_b").orderBy("vec_id"))
    base = good.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    asking = good.where("asks").select("vec_id", "embedding")
    rows = good.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    across, down = -(-rows[0] // BLOCK_VECTORS) or 1, -(-rows[1] // BLOCK_QUERIES) or 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    base = base.withColumn("base_block", F.pmod(F.xxhash64("vec_id"), F.lit(across)).cast("int")).withColumn("query_block", every(down))
    asking = asking.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(down)).cast("int")).withColumn("base_block", every(across))
    turn = rotation(size)
    grouped = [x.groupBy("query_block", "base_block") for x in (asking, base)]
    found = grouped[0].cogroup(grouped[1]).applyInArrow(lambda q, b: _search(q, b, k, turn), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
