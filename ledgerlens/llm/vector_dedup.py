"""Near-duplicate embeddings by Euclidean p-stable hashing.

On the unit sphere, a cosine of c is a distance of sqrt(2 - 2c).  A vector's hash is
its projection on a random direction, shifted and cut into steps; near vectors
mostly fall into the same step.  Several hashes together name a bucket, and
several tables of buckets make it unlikely that a near pair never meets.
Vectors that share a bucket are compared by exact cosine in double precision.

Equal vectors are compared once, for all their copies.  Large buckets are split
into blocks (see ``blocks``), and a block reports link counts and one link a
row, not its pairs.  A pair that shares buckets in several tables counts in the
first of them only.

Defined results: a vector that is NULL, zero, or has a NULL or non-finite component
links with nothing and forms a component of its own.  An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.blocks import by_block, each_block, in_blocks, linked_roots
from ledgerlens.llm.components import components
from ledgerlens.llm.runtime import written
from ledgerlens.llm.vectors import dimensions, matrix, same_vector, unit, usable

SIMILARITY = 0.9
#: Share of pairs at exactly the threshold that meet in a table at least; nearer pairs meet more often.
RECALL = 0.99
#: Width of a hash's steps, for vectors of length 1.
STEP = 2.0
#: Unrelated vectors that may share a bucket on average.
STRANGERS = 200
SEED = 71


def meeting_chance(distance: float, step: float = STEP) -> float:
    """The chance that two points at ``distance`` have the same hash."""
    t = step / distance
    return 2 * NormalDist().cdf(t) - 1 - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_sizes(vectors: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Hashes to a bucket and number of tables for so many vectors.

    More vectors need more hashes to keep strangers apart, and these more
    tables to keep near pairs together.
    """
    strangers = meeting_chance(math.sqrt(2))
    hashes = max(2, math.ceil(math.log(max(vectors, 1) / STRANGERS) / -math.log(strangers)))
    near = meeting_chance(math.sqrt(2 - 2 * similarity)) ** hashes
    return hashes, math.ceil(math.log(1 - recall) / math.log(1 - near))


def _buckets(batches: Iterator[pa.RecordBatch], size: int, hashes: int, tables: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((size, hashes * tables))
    shifts = random.uniform(0, STEP, hashes * tables)
    mixers = random.integers(1 << 62, size=hashes, dtype=np.int64) | 1
    for batch in batches:
        steps = np.floor((unit(matrix(batch.column("embedding"))) @ directions + shifts) / STEP).astype(np.int64)
        mixed = (steps.reshape(-1, tables, hashes) * mixers).sum(axis=2)
        buckets = ((mixed ^ (mixed >> 29)) * 0x5851F42D4C957F2D >> 32).astype(np.int32)
        lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), buckets.reshape(-1))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "buckets"])


def _links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for block in each_block(batches):
        ids = block.column("rep").to_numpy()
        side, copies = block.column("side").to_numpy(), block.column("copies").to_numpy()
        vectors = unit(matrix(block.column("embedding")))
        near = vectors @ vectors.T >= similarity
        np.fill_diagonal(near, False)
        if block.column("sides")[0].as_py() == 2:
            near &= side[:, None] != side[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        # A pair counts in the first table where its vectors share a bucket.
        table = block.column("table")[0].as_py()
        buckets = np.stack(block.column("buckets").to_numpy())[:, :table]
        first = np.concatenate([~(buckets[a[i : i + 65_536]] == buckets[b[i : i + 65_536]]).any(axis=1) for i in range(0, len(a), 65_536)])
        links = np.bincount(a[first], weights=copies[b[first]], minlength=len(ids)).astype(np.int64)
        roots = linked_roots(len(ids), a, b)
        linked = np.unique(a)
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[roots[linked]])], ["rep", "links", "linked"])


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``similarity``;
    ``component_id`` is the smallest id reachable by such links, and the vector
    with that id is ``kept``.
    """
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", *same_vector())
    distinct = written(
        good.groupBy("same_a", "same_b").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    size = dimensions(distinct)
    hashes, tables = table_sizes(distinct.count(), similarity, recall)
    points = distinct.select("rep", "copies", "embedding")
    schema = T.StructType([*points.schema.fields, T.StructField("buckets", T.ArrayType(T.IntegerType()))])
    placed = points.mapInArrow(lambda x: _buckets(x, size, hashes, tables), schema)
    rows = written(placed, "vector-buckets").select("*", F.posexplode("buckets").alias("table", "bucket"))
    blocks = by_block(in_blocks(rows, ["table", "bucket"], "rep"))
    found = written(blocks.mapInArrow(lambda x: _links(x, similarity), "rep long, links long, linked long"), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("linked").alias("b"))).withColumnRenamed("id", "rep")
    about = distinct.drop("embedding").join(counts, "rep", "left").join(groups, "rep", "left")
    about = about.select("same_a", "same_b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    keys = [F.when(usable(F.col("embedding")), key).alias(name) for key, name in zip(same_vector(), ("same_a", "same_b"))]
    joined = vectors.select("vec_id", *keys).join(about, ["same_a", "same_b"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
