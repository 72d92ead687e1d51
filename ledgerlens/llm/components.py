"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``least``, the smallest of each ``a`` and its neighbours ``b``.

    The minimum is combined before the shuffle, and a hub's edges meet it in a
    join, which adaptive execution splits; no task holds a hub's neighbours.
    """
    least = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """The component of each node in ``edges`` (``a``, ``b``): ``id`` and ``component``, its smallest id.

    Large-star and small-star steps alternate: the first links a node's larger
    neighbours to the smallest one around it, the second its smaller ones.
    Every step keeps what is connected, and all end as stars around the
    smallest ids.  Each round is cut off with a checkpoint in the shared folder.
    Self-links, repeated edges and edges with a NULL end are allowed and add
    nothing; no edges give no rows.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a is not null and b is not null and a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large)
        joined = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = joined.unionAll(small.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)
