"""Finding stretches of text that repeat themselves, and cutting them to one period.

A run is a stretch of words in which words ``period`` apart are the same, that
holds its period at least twice and at least ``MIN_WORDS`` words, and that no
neighbouring word extends.  A run of period p covers two neighbouring points of
the grid 0, p, 2p, ..., so only such pairs of places are looked at, for every p:
in all about n log n of them.  How far each pair extends is answered exactly by
a run-length grammar of the text (see ``run_grammar``).

Defined results: a NULL text, an empty one and one without words have no runs and
the empty text as result.  Rows are treated one by one, repeated ones alike; only
``doc_id`` and ``text`` are used.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.bpe import pieces
from ledgerlens.llm.run_grammar import RunGrammar
from ledgerlens.llm.words import hashed_words, kept_texts, marked

#: The fewest words of a run.
MIN_WORDS = 12
#: Pairs of places looked at together, to bound memory on long texts.
PAIRS_AT_ONCE = 1 << 20

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def grid_pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The first places and distances of neighbouring grid points, for every period and text."""
    sizes = np.diff(bounds)
    periods = np.maximum(sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    counts = (sizes[text] - 1) // period
    part = np.cumsum(counts) // PAIRS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for begin, end in zip(cuts, cuts[1:]):
        own, p = counts[begin:end], np.repeat(period[begin:end], counts[begin:end])
        step = np.arange(len(p)) - np.repeat(np.cumsum(own) - own, own)
        yield np.repeat(bounds[text[begin:end]], own) + step * p, p


def find_runs(hashes: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """The runs of all texts as rows (start, stop, period), in order; starts and stops count the words of all."""
    # Every text ends with a symbol of its own, and one stands before the first.
    words = np.unique(hashes, return_inverse=True)[1]
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    symbols = np.arange(len(hashes) + len(bounds)) + len(hashes)
    symbols[np.arange(len(hashes)) + texts + 1] = words
    grammar = RunGrammar(symbols)
    found = [np.empty((0, 3), dtype=np.int64)]
    for at, period in grid_pairs(bounds):
        same = np.flatnonzero(words[at] == words[at + period])
        at, period = at[same], period[same]
        place = at + texts[at] + 1
        stop = at + period + grammar.ahead(place, place + period)
        far = np.flatnonzero(stop > at + period)
        at, period, place, stop = at[far], period[far], place[far], stop[far]
        start = at - grammar.behind(place, place + period)
        run = stop - start >= np.maximum(min_words, 2 * period)
        found.append(np.unique(np.stack([start[run], stop[run], period[run]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period find the same stretch; the smallest comes first.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _collapsed(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for texts in pieces(batch.column("text")):
            hashes, bounds = hashed_words(texts)
            start, stop, period = find_runs(hashes, bounds, min_words).T
            kept = kept_texts(texts, bounds, marked(len(hashes), start + period, stop))
            owner = np.searchsorted(bounds, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(stop - start), pa.array(period)], ["start", "length", "period"])
            offsets = np.searchsorted(start, bounds).astype(np.int32)
            ids = batch.column("doc_id").slice(begin, len(texts)).cast(pa.int64())
            begin += len(texts)
            columns = [ids, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, runs), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its ``runs``, by start, and its ``text`` with each cut to one period.

    A word goes if any run holds it after its first period; the others are
    joined by single spaces.  ``n_words`` counts the words of the input.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _collapsed(batches, min_words), RUNS_SCHEMA)
