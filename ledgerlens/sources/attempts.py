"""Write-once output folders for batches that may run more than once.

A micro-batch replayed after a crash must not duplicate its output, and
nothing may delete what an earlier run wrote.  Each run of a batch therefore
writes a new ``attempt=<time>-<id>`` folder inside the batch's folder, and
readers take the newest attempt that Spark finished (``_SUCCESS`` written).
A replayed batch writes the same rows again, so whichever complete attempt
is read, the result is the same.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_PREFIX = "attempt="


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    fs, hpath = _hadoop(spark, path)
    return bool(fs.isFile(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Sorted sub-folders of ``path`` on any Hadoop file system (empty if absent)."""
    fs, hpath = _hadoop(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once Spark has committed a write to ``path`` (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _hadoop(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def write_attempt(df: DataFrame, batch_dir: str) -> str:
    """Write ``df`` as a new attempt inside ``batch_dir``; return the attempt's path."""
    path = f"{batch_dir.rstrip('/')}/{ATTEMPT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The newest complete attempt inside ``batch_dir``, or None."""
    attempts = [
        p for p in list_subdirs(spark, batch_dir)
        if p.rsplit("/", 1)[-1].startswith(ATTEMPT_PREFIX) and is_complete(spark, p)
    ]
    return attempts[-1] if attempts else None


class BatchResults:
    """A result recomputed per micro-batch under ``<root>/batch=<n>``; the newest batch counts.

    Each run of a batch writes a write-once attempt, so a replayed batch
    never removes what an earlier run wrote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, result: DataFrame, batch_id: int) -> None:
        write_attempt(result, f"{self.root}/batch={batch_id}")

    def before(self, batch_id: int | None) -> DataFrame | None:
        """The newest complete result from before a batch (None: of all), if any."""
        numbers = [int(p.rsplit("=", 1)[-1]) for p in list_subdirs(self.spark, self.root)]
        for number in sorted((n for n in numbers if batch_id is None or n < batch_id), reverse=True):
            attempt = latest_attempt(self.spark, f"{self.root}/batch={number}")
            if attempt is not None:
                return self.spark.read.parquet(attempt)
        return None

    def latest(self) -> DataFrame:
        result = self.before(None)
        if result is None:
            raise FileNotFoundError(f"no complete result under {self.root}")
        return result
