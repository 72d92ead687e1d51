"""The job that plans a mix of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix
from ledgerlens.llm.runtime import documents


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents to the sources' target weights: the words each source supplies and each document gives."""
    planned = mix(documents(spark, base_dir))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken, "source")
