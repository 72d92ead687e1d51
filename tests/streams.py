"""Helpers for streaming tests: land topic files in a folder in arrival order."""

import os

import pyarrow.parquet as pq

from tests.conftest import TABLES


def land_in_chunks(source_file, folder, chunks):
    """Split a parquet table by row order into ``chunks`` files; return their paths (unwritten)."""
    table = pq.read_table(source_file)
    n = table.num_rows
    size = (n + chunks - 1) // chunks
    parts = [table.slice(i * size, size) for i in range(chunks)]
    os.makedirs(folder, exist_ok=True)
    return parts


def land(part, folder, index):
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(part, path)
    return path


def in_folders(spark, base, to, files):
    """Copy the tables in ``base`` so that each is a folder of ``files`` files; return the copy's path."""
    for name in TABLES:
        spark.read.parquet(f"{base}/{name}.parquet").repartition(files).write.parquet(f"{to}/{name}.parquet")
    return to
