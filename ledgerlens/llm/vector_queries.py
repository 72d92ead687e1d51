"""Jobs over the table of embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.runtime import ready
from ledgerlens.llm.vector_dedup import near_duplicates
from ledgerlens.llm.vector_search import nearest
from ledgerlens.sources.tables import read_table

#: Every so many ids ask for their neighbours.
QUERY_STRIDE = 50


def deduplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which embeddings are near-duplicates of which, and the one to keep of each group."""
    return near_duplicates(read_table(ready(spark), base_dir, "embeddings"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all the others."""
    return nearest(read_table(ready(spark), base_dir, "embeddings"), F.col("vec_id") % QUERY_STRIDE == 0)
