"""Jobs that turn documents into token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import encode_and_decode
from ledgerlens.llm.runtime import documents, ready
from ledgerlens.llm.token_blocks import read_token_blocks, write_token_blocks
from ledgerlens.session import work_dir

END_ID = 2


def token_digests(docs: DataFrame) -> DataFrame:
    """Per encoded document: its token count, and digests of its ids and of the text decoded from them."""
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again, as digests to compare runs by."""
    return token_digests(encode_and_decode(documents(spark, base_dir)))


def write_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's ids as compressed blocks, read them back, and say where each document lies."""
    docs = documents(ready(spark), base_dir)
    folder = work_dir(spark, "token-blocks")
    write_token_blocks(docs, folder, END_ID)
    return read_token_blocks(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))
