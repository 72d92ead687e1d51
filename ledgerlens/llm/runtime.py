"""What the jobs of this package need of a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import prepare, work_dir
from ledgerlens.sources.tables import read_table

#: Rows handed to Python at once.  Documents can be long, so far fewer than Spark's 10,000.
ROWS_PER_BATCH = "512"


def ready(spark: SparkSession) -> SparkSession:
    """Prepare a session for the jobs of this package: Python workers are handed few rows at once."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder, and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and an expensive column is computed once.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(ready(spark), base_dir, "documents")


def sampled(key: str, most: int, rows: int) -> Column:
    """Whether a row is in a sample of about ``most`` of ``rows`` rows, by the hash of its key.

    All 64 bits count, so that the share may be as small as it has to be.
    """
    if rows <= most:
        return F.lit(True)
    return F.xxhash64(key) < F.lit((most << 64) // rows - (1 << 63))
