"""Reading embeddings into matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector can be compared by cosine: it has only finite components, and one that isn't 0."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def same_vector() -> list[Column]:
    """128 bits that are equal for equal vectors."""
    return [F.xxhash64("embedding").alias("same_a"), F.xxhash64(F.lit(1), "embedding").alias("same_b")]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row divided by its length; by its largest component first, so that squares stay in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def dimensions(vectors: DataFrame) -> int:
    """The length that vectors have; 0 without any.  Vectors of different lengths can't be compared."""
    lengths = vectors.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"embeddings have from {lengths[0]} to {lengths[1]} components")
    return lengths[0] or 0
