"""Jobs that filter and clean the table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.licences import find_licences
from ledgerlens.llm.line_dedup import remove_boilerplate
from ledgerlens.llm.passages import remove_repeated_passages
from ledgerlens.llm.quality import classify_quality
from ledgerlens.llm.runtime import documents
from ledgerlens.llm.text_dedup import similar_documents
from ledgerlens.llm.toxicity import score_documents
from ledgerlens.sources.tables import read_table


def scan_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence that each document states, if any, and the lines that state it."""
    return find_licences(documents(spark, base_dir))


def classify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of each document, and whether to keep it, by a classifier that needs no labels."""
    return classify_quality(documents(spark, base_dir)).select("doc_id", "quality_score", "keep")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, by a lexicon learned from two thirds of the labels."""
    scored = score_documents(documents(spark, base_dir), read_table(spark, base_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def remove_boilerplate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many sites share, and how many were removed."""
    return remove_boilerplate(documents(spark, base_dir)).select("doc_id", "text", "removed_lines")


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return similar_documents(documents(spark, base_dir))


def remove_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages found elsewhere too, and a digest of the text without them."""
    cleaned = remove_repeated_passages(documents(spark, base_dir))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
