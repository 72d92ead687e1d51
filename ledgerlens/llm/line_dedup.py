"""Removing boilerplate lines that many sites share.

A line is boilerplate when it stands on at least ``MIN_SITES`` distinct sites,
counted over one document of each group of near copies.  So a text that was
copied to many sites counts once, and is left whole for document-level
deduplication.

HyperLogLog sketches of each line's sites, which merge as rows are aggregated,
first tell which lines may be boilerplate: a line found in a third of all
documents costs one sketch a task.  Only such lines get exact counts.

Defined results: a NULL text stays NULL; blank lines are never boilerplate; a
text all of whose lines are removed becomes empty.  Documents with a NULL source
count as no site.  Lines are compared without their outer white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.runtime import written
from ledgerlens.llm.text_dedup import similar_documents

MIN_SITES = 5
#: An estimate this far below the threshold, as a share of it, may be on the wrong side.
NEAR = 0.15


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """128 bits would be safer still, but a chance match only removes a line if the other one is boilerplate."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"[\r\t]+", " ")))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` keys of boilerplate in ``docs`` (``doc_id``, ``text``, ``source``), with ``sites``."""
    lines = docs.where("source is not null").select("doc_id", F.col("source").alias("site"), F.explode(_lines("text")).alias("line"))
    lines = lines.where(r"line rlike '\\S'").select(_line_key(F.col("line")).alias("line"), "doc_id", "site")
    # A line can't stand on more sites than it has rows, and most have one.
    often = lines.groupBy("line").agg(F.count("*").alias("rows")).where(F.col("rows") >= min_sites).select("line")
    spread = lines.join(often, "line").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"))
    wide = written(spread.where(F.col("sites") >= min_sites * (1 - NEAR)).select("line"), "wide-lines")
    held = written(lines.join(wide, "line"), "wide-line-rows")
    # All documents are compared: picking those that hold such a line would shuffle every text once more.
    copies = similar_documents(docs).select("doc_id", "component_id")
    # Of each group of copies, the first document that holds the line stands for all.
    once = held.join(copies.distinct(), "doc_id").groupBy("line", "component_id").agg(F.min_by("site", F.struct("doc_id", "site")).alias("site"))
    # Distinct values are counted in two steps, so a frequent line's rows are combined before they meet.
    return once.groupBy("line").agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites)


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and ``removed_lines``, how many there were.

    Needs ``doc_id``, ``text`` and ``source``; a column named ``removed_lines`` is replaced.
    """
    found = written(boilerplate_lines(docs, min_sites), "boilerplate-lines").select("line")
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.transform(_lines("text"), _line_key))).alias("line"))
    # Only documents that hold boilerplate get a list, no longer than their own lines.
    marks = lines.join(found, "line").groupBy("doc_id").agg(F.collect_set("line").alias("_marks"))
    held = docs.select("doc_id", F.struct(*[docs[c] for c in docs.columns if c != "removed_lines"]).alias("_doc")).join(marks, "doc_id", "left")
    text = F.col("_doc.text")
    kept = F.filter(_lines(text), lambda line: ~F.array_contains("_marks", _line_key(line)))
    cleaned = held.withColumn("_kept", F.when(F.col("_marks").isNotNull(), kept))
    columns = [F.col("_doc")[c].alias(c) if c != "text" else F.when(F.col("_kept").isNull(), text).otherwise(F.array_join("_kept", "\n")).alias("text") for c in docs.columns if c != "removed_lines"]
    removed = F.coalesce(F.size(_lines(text)) - F.size("_kept"), F.lit(0)).alias("removed_lines")
    return cleaned.select(*columns, removed)
