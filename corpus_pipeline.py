"""From raw documents to token ids, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes a
stage's result to the shared checkpoint folder and hands the next stage the
files, so a failed stage doesn't repeat the ones before it.

    toxicity            toxic documents go
    line_dedup          lines that many sites share are cut out
    near_duplicates     one document of each group of near copies stays
    source_mix          documents are repeated or sampled to the sources' target weights
    token_ids           texts are encoded, and decoded again to confirm that nothing is lost

Every stage but the last returns the columns it was given.  Each keeps rows with
NULLs; an empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import encode_and_decode
from ledgerlens.llm.line_dedup import remove_boilerplate
from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.runtime import documents, ready, written
from ledgerlens.llm.text_dedup import without_near_duplicates
from ledgerlens.llm.toxicity import score_documents
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` doesn't call toxic."""
    scored = score_documents(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), read_table(ready(spark), sf_dir, "labels"))
    return scored.where("predicted = 0").select("row.*")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without boilerplate lines; ``n_chars`` follows the text."""
    ready(spark)
    cleaned = remove_boilerplate(docs)
    n_chars = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ready(spark)
    return without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: a document that is taken several times has as many rows."""
    ready(spark)
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document: its token ``ids``, ``n_tokens``, and whether decoding gives the text back (``lossless``)."""
    ready(spark)
    encoded = encode_and_decode(docs)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
