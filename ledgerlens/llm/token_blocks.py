"""Token ids in compressed blocks, with an index of where each document starts.

Documents are laid end to end in ascending ``doc_id`` order.  Their ids are
stored in blocks by patched frame-of-reference coding: the block's smallest id
is subtracted, the differences are packed at a bit width that a chosen
percentile of them fits, and the few larger ones are listed apart with their
positions.  A block holds whole documents, so any document can be read alone.

A token folder holds two Parquet tables.  ``blocks`` has one row per block, with
its place (``part``, ``first``: the ids before it in its part), its coding and
the documents in it.  ``parts`` says how many ids come before each part.
Spark's writer commits them, so a lost task is simply run again.

Defined results: a NULL text is encoded as the empty text; every document gets
the end id, so none is empty.  NULL ids come first.  An empty table gives an
empty folder that reads as no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import default_tokenizer_path, encoder, pieces

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 16_384
#: Share of a block's differences that fit its bit width; the others are exceptions.
WIDTH_PERCENTILE = 98.0

BLOCK_SCHEMA = (
    "part int, first long, n_ids long, smallest int, width int, packed binary, "
    "exception_at binary, exception_value binary, doc_ids array<bigint>, doc_lengths array<bigint>"
)
_BLOCK_TYPES = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("smallest", pa.int32()),
    ("width", pa.int32()), ("packed", pa.binary()), ("exception_at", pa.binary()), ("exception_value", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
])


def _holder(width: int) -> np.dtype:
    """The smallest big-endian integer that holds ``width`` bits."""
    return np.dtype(">u2" if width <= 16 else ">u4")


def pack(ids: np.ndarray, percentile: float = WIDTH_PERCENTILE) -> dict:
    """Code ids as differences from the smallest, at a width that ``percentile`` of them fit."""
    smallest = int(ids.min()) if len(ids) else 0
    rest = (ids - smallest).astype("<u4")
    place = min(int(len(ids) * percentile / 100), len(ids) - 1)
    width = int(np.partition(rest, place)[place]).bit_length() if len(ids) else 0
    large = np.flatnonzero(rest >> width)
    whole = _holder(width)
    bits = np.unpackbits(rest.astype(whole).view(np.uint8).reshape(len(rest), whole.itemsize), axis=1)[:, whole.itemsize * 8 - width :]
    return {
        "smallest": smallest,
        "width": width,
        "packed": np.packbits(bits).tobytes(),
        "exception_at": large.astype("<u4").tobytes(),
        "exception_value": rest[large].astype("<u4").tobytes(),
    }


def unpack(n_ids: int, smallest: int, width: int, packed: bytes, exception_at: bytes, exception_value: bytes) -> np.ndarray:
    """The ids that ``pack`` coded."""
    whole = _holder(width)
    bits = np.zeros((n_ids, whole.itemsize * 8), dtype=np.uint8)
    bits[:, whole.itemsize * 8 - width :] = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_ids * width).reshape(n_ids, width)
    rest = np.packbits(bits).view(whole).astype("<u4")
    rest[np.frombuffer(exception_at, "<u4")] = np.frombuffer(exception_value, "<u4")
    return rest + np.uint32(smallest)


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, first = TaskContext.get().partitionId(), 0
    end = np.array([end_id], dtype=np.int32)
    doc_ids, ids, held = [], [], 0

    def close() -> dict:
        joined = np.concatenate([x for doc in ids for x in (doc, end)])
        lengths = [len(doc) + 1 for doc in ids]
        return pack(joined) | {"part": part, "first": first, "n_ids": len(joined), "doc_ids": list(doc_ids), "doc_lengths": lengths}

    for batch in batches:
        names = iter(batch.column("doc_id").to_pylist())
        rows = []
        for piece in pieces(batch.column("text")):
            for doc in encoder(tokenizer_path).encode(piece):
                doc_ids.append(next(names))
                ids.append(doc)
                held += len(doc) + 1
                if held >= BLOCK_IDS:
                    rows.append(close())
                    first += held
                    doc_ids, ids, held = [], [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK_TYPES)
    if ids:
        yield pa.RecordBatch.from_pylist([close()], schema=_BLOCK_TYPES)


def write_token_blocks(docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None) -> None:
    """Encode every document, append ``end_id`` to each, and write the blocks to ``folder``."""
    path = tokenizer_path or default_tokenizer_path()
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, path, end_id), BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    # One row per writing task, so the running total is over a small table.
    totals = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before")).write.parquet(f"{folder}/parts")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = unpack(*(block[k] for k in ("n_ids", "smallest", "width", "packed", "exception_at", "exception_value")))
            stops = np.cumsum(block["doc_lengths"])
            starts = stops - block["doc_lengths"]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": pa.array(starts + block["start"], pa.int64()),
                "n_tokens": pa.array(block["doc_lengths"], pa.int64()),
                "token_bytes": pa.array([ids[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
            })


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ``start`` among all ids, its ``n_tokens`` and its ids as little-endian 32-bit ``token_bytes``."""
    blocks = spark.read.parquet(f"{folder}/blocks").join(spark.read.parquet(f"{folder}/parts"), "part")
    placed = blocks.withColumn("start", F.col("first") + F.col("ids_before")).drop("part", "first", "ids_before")
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, token_bytes binary")
