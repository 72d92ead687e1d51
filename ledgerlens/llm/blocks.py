"""Comparing the rows of a bucket with each other, however large the bucket.

A bucket of at most ``BLOCK_ROWS`` rows is one block.  A larger one is dealt into
parts, and every two parts meet in a block of their own, so its comparisons are
spread over tasks and no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4_096


def in_blocks(rows: DataFrame, bucket: list[str], row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` of buckets with two rows or more, dealt into blocks.

    Adds ``block``, which tells blocks apart, ``side`` (0 or 1: the part a row
    belongs to) and ``sides`` (2 where rows need comparing across sides only).
    """
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_rows") / block_rows).cast("int")
    dealt = rows.join(sizes, bucket).withColumn("_parts", parts)
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    pair = [F.least("_part", "_other"), F.greatest("_part", "_other")]
    return (
        dealt.withColumn("block", F.xxhash64(*bucket, *pair))
        .withColumn("side", (F.col("_part") > F.col("_other")).cast("int"))
        .withColumn("sides", F.when(F.col("_part") == F.col("_other"), 1).otherwise(2))
        .drop("_rows", "_parts", "_part", "_other")
    )


def by_block(rows: DataFrame) -> DataFrame:
    """``rows`` with each block's together, one after another, as ``each_block`` needs them."""
    return rows.repartition("block").sortWithinPartitions("block")


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The blocks of a partition that ``by_block`` sorted, one at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        bounds = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        for start, stop in zip(bounds, bounds[1:]):
            if start == stop:
                continue
            if held and held[-1].column("block")[0].as_py() != block[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


class LinkedRows:
    """Which rows of a block are linked, directly or through others."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def unlinked(self, row: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that aren't linked with ``row`` yet."""
        return others[self.root[others] != self.root[row]]

    def link(self, row: int, others: np.ndarray) -> None:
        """Put ``row``, ``others`` and all rows linked with them together, under the smallest of their roots."""
        roots = np.unique(np.append(self.root[others], self.root[row]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def linked_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row it is linked with through the pairs ``a``, ``b``, or itself."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
