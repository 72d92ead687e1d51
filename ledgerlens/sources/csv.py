"""Labelled transactions in CSV files with a header row.

Columns are bound by header name, in any order, and cast to the declared
types; a cell that cannot be read as its type fails the read.  Only an
empty cell is NULL: text such as ``NA`` or ``null`` stays text, and
timestamps stay the text that was written.  A row is one line, so large
files are split among tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LABELLED_FIELDS
from ledgerlens.session import prepare

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_labelled_csv(
    spark: SparkSession, path: str | list[str], fields: list[tuple[str, str]] = LABELLED_FIELDS
) -> DataFrame:
    """Read labelled CSV files, binding columns by header name to declared types.

    Spark takes the names from one file's header, so files are read together
    only where their headers agree.
    """
    headers = _headers(prepare(spark), path)
    if not headers:
        raise ValueError(f"no CSV header in {path}")
    return functools.reduce(DataFrame.unionByName, [_bound(spark, files, fields) for _, files in sorted(headers.items())])


def _headers(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """Each distinct header line with the files that have it; empty files have none.

    Every part of a file is a task, which stops after its first lines, so
    files are neither read whole nor opened one after another.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # A file counts as a full task, however small; otherwise a task has several and can't stop after the first.
    packing = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(packing)
    spark.conf.set(packing, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        first = lines.mapInArrow(_first_line, lines.schema).where(F.col("file_block_start") == 0)
        found = first.groupBy("value").agg(F.collect_list("file_path").alias("files")).collect()
    finally:
        spark.conf.set(packing, before)
    # The reader takes paths, while the metadata column holds URIs.
    return {r.value: [unquote(file) for file in r.files] for r in found if r.value}


def _first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.slice(0, 1)
            return


def _bound(spark: SparkSession, files: list[str], fields: list[tuple[str, str]]) -> DataFrame:
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(files)
    missing = [n for n, _ in fields if n not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    return raw.select(*[_typed(n, t) for n, t in fields])


def _typed(name: str, type_name: str):
    """Cast a text cell to its declared type; a cell that does not fit fails the read.

    The check does not depend on the session's ANSI setting: ``try_cast``
    gives NULL for a bad cell, and a non-empty cell that became NULL raises.
    """
    cell = F.col(f"`{name}`")
    if type_name == "string":
        return cell.alias(name)
    typed = cell.try_cast(type_name)
    message = F.concat(F.lit(f"cannot read {name} as {type_name}: "), cell)
    return F.when(cell.isNotNull() & typed.isNull(), F.raise_error(message).cast(type_name)).otherwise(typed).alias(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a frame as CSV with a header, quoting as needed and doubling inner quotes."""
    # Spark trims outer spaces on write unless told not to; values must survive unchanged.
    df.write.options(
        header="true",
        escape='"',
        quote='"',
        emptyValue='""',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        encoding="UTF-8",
    ).mode("errorifexists").csv(path)
