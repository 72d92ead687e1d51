"""Removing passages that stand in more than one place of a corpus.

A window is ``WINDOW`` consecutive words of one document.  A word goes if a
window that covers it also begins anywhere else, in the same document or another.

Documents are dealt into shards of a bounded size.

1.  Each window has a phrase: of the ``PHRASE``-word sequences in it, the one with
    the least hash.  Equal windows have equal phrases, and neighbouring windows
    mostly share theirs, so counting phrases tells cheaply where windows may recur.
2.  Stretches of text whose phrases recur are written down, and their windows are
    counted.  Those found twice are confirmed; each is kept in one stretch that holds
    it, and confirmed windows in a row make up a passage.
3.  Every shard gets the passages that share a phrase with it.  Their phrases are
    compiled into an Aho-Corasick automaton, and the shard's documents are streamed
    through it.  From each phrase that it finds, text and passage are compared word
    by word, as far as a window reaches.

A passage that a third of all documents hold costs one row a shard in the first
step, and one copy a shard in the last.  Windows are told apart by 64-bit hashes.

Defined results: a NULL text has no words.  Texts shorter than a window stay as
they are.  Each row counts as a document, so all words of repeated rows go if they
are as long as a window.  Only ``doc_id`` and ``text`` are used.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import pieces
from ledgerlens.llm.runtime import written
from ledgerlens.llm.words import hashed_words, kept_texts, marked, sequence_hashes

WINDOW = 35
PHRASE = 18
#: Text of a shard, which bounds its automaton.
SHARD_BYTES = 8 << 20
#: Windows of a stretch; a longer one is cut, so that no row grows with a document.
STRETCH_WINDOWS = 1_000

CLEANED_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, length: long>>, text string"


def window_phrases(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places where windows begin, where each one's phrase does, and the hashes of all phrases."""
    phrases = sequence_hashes(hashes, PHRASE)
    least, at = phrases, np.arange(len(phrases))
    reach, needed = 1, WINDOW - PHRASE + 1
    while reach < needed and len(least):
        step = min(reach, needed - reach)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        reach += step
    whole = np.repeat(bounds[1:], np.diff(bounds))[: len(at)] - np.arange(len(at)) >= WINDOW
    starts = np.flatnonzero(whole)
    return starts, at[starts], phrases


def in_a_row(starts: np.ndarray, most: int | None = None) -> list[tuple[int, int]]:
    """Sorted window starts as ranges of neighbours, of at most ``most`` windows."""
    if not len(starts):
        return []
    cuts = [0, *(np.flatnonzero(np.diff(starts) != 1) + 1).tolist(), len(starts)]
    ranges = [(int(starts[a]), int(starts[b - 1]) + 1) for a, b in zip(cuts, cuts[1:])]
    return ranges if most is None else [(x, min(x + most, b)) for a, b in ranges for x in range(a, b, most)]


def _texts_of(words: list[bytes], ranges: list[tuple[int, int]]) -> pa.Array:
    """The text of the windows that begin within each range."""
    return pa.array([b" ".join(words[a : b + WINDOW - 1]) for a, b in ranges], pa.binary()).cast(pa.string())


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard, begin = batch.column("shard").to_numpy(), 0
        for texts in pieces(batch.column("text")):
            hashes, bounds = hashed_words(texts)
            _, at, phrases = window_phrases(hashes, bounds)
            at = np.unique(at)
            own = shard[begin + np.searchsorted(bounds, at, side="right") - 1]
            begin += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(phrases[at].view(np.int64))], ["shard", "phrase"])


def _each_shard(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[list[pa.Array], pa.RecordBatch]]:
    """The documents of each shard in small batches, with all of the shard's keys, which come before them."""
    shard, keys = None, []
    for batch in batches:
        own = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)]
        for start, stop in zip(cuts, cuts[1:]):
            part = batch.slice(start, stop - start)
            if stop > start and own[start] != shard:
                shard, keys = own[start], []
            known = len(part) - part.column(key).null_count
            if known:
                keys.append(part.column(key).slice(0, known))
            if known < len(part):
                yield keys, part.slice(known)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, recurring = None, None
    for keys, docs in _each_shard(batches, "phrase"):
        if keys is not held:
            held, recurring = keys, np.concatenate([np.empty(0, np.int64), *(k.to_numpy() for k in keys)])
        for texts in pieces(docs.column("text")):
            hashes, bounds = hashed_words(texts)
            starts, at, phrases = window_phrases(hashes, bounds)
            able = np.isin(phrases.view(np.int64), recurring)[at]
            ranges = in_a_row(starts[able], STRETCH_WINDOWS)
            if ranges:
                yield pa.RecordBatch.from_arrays([_texts_of(b" ".join(texts).split(), ranges)], ["text"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stretch, begin = batch.column("stretch").to_numpy(), 0
        for texts in pieces(batch.column("text")):
            hashes, bounds = hashed_words(texts)
            starts = window_phrases(hashes, bounds)[0]
            own = stretch[begin + np.searchsorted(bounds, starts, side="right") - 1]
            begin += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(sequence_hashes(hashes, WINDOW)[starts].view(np.int64)), pa.array(own)], ["window", "stretch"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, phrases_of = [], []
        for text, confirmed in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("windows")):
            hashes, bounds = hashed_words([text])
            starts, at, phrases = window_phrases(hashes, bounds)
            ranges = in_a_row(starts[np.isin(sequence_hashes(hashes, WINDOW).view(np.int64), confirmed.values.to_numpy())])
            found.append(_texts_of(text.split(), ranges))
            phrases_of += [np.unique(phrases[at[a:b]]).view(np.int64) for a, b in ranges]
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(found), pa.array(phrases_of, pa.list_(pa.int64()))], ["passage", "phrases"])


class PassageFinder:
    """Finds what texts share with a set of passages, in stretches of a window or more."""

    def __init__(self, passages: list[bytes]):
        self._words, self._bounds = hashed_words(passages)
        _, at, self._phrases = window_phrases(self._words, self._bounds)
        at = np.unique(at)
        symbols = self._symbols(self._words)
        # Places of a phrase count once for each surroundings, as far as a window reaches.
        places: dict[tuple, dict[tuple, int]] = {}
        inside = np.searchsorted(self._bounds, at, side="right")
        for place, low, high in zip(at.tolist(), self._bounds[inside - 1].tolist(), self._bounds[inside].tolist()):
            begin = max(place - WINDOW + PHRASE, low)
            around = (place - begin, self._words[begin : min(place + WINDOW, high)].tobytes())
            places.setdefault(tuple(symbols[place : place + PHRASE]), {})[around] = place
        self._places = np.array([p for own in places.values() for p in own.values()], dtype=np.int64)
        self._count = np.array([len(own) for own in places.values()], dtype=np.int64)
        self._first = np.cumsum(self._count) - self._count
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for number, phrase in enumerate(places):
            self._automaton.add_word(phrase, number)
        self._automaton.make_automaton()

    @staticmethod
    def _symbols(hashes: np.ndarray) -> list[int]:
        """Six bits of each word: an automaton tries the branches of a state in turn, so few are fast.

        Whole hashes are compared where it finds a phrase.
        """
        return (hashes >> np.uint64(58)).tolist()

    def _found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a phrase begins in the texts, and in a passage: every pair of such places."""
        if not len(self._places):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        hits = np.array(list(self._automaton.iter(tuple(self._symbols(hashes)))), dtype=np.int64).reshape(-1, 2)
        count = self._count[hits[:, 1]]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at, place = np.repeat(hits[:, 0] - PHRASE + 1, count), self._places[np.repeat(self._first[hits[:, 1]], count) + number]
        same = sequence_hashes(hashes, PHRASE)[at] == self._phrases[place]
        return at[same], place[same]

    def shared(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which words of some texts lie in a window that a passage holds."""
        at, place = self._found(hashes)
        text, passage = np.searchsorted(bounds, at, side="right"), np.searchsorted(self._bounds, place, side="right")
        before = self._reach(hashes, at, place, np.minimum(at - bounds[text - 1], place - self._bounds[passage - 1]), -1)
        room = np.minimum(bounds[text] - at, self._bounds[passage] - place) - PHRASE
        after = self._reach(hashes, at + PHRASE - 1, place + PHRASE - 1, room, 1)
        wide = (room >= 0) & (before + PHRASE + after >= WINDOW)
        return marked(len(hashes), (at - before)[wide], (at + PHRASE + after)[wide])

    def _reach(self, hashes: np.ndarray, at: np.ndarray, place: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
        """How many words text and passage share beyond a phrase, within ``room`` and as far as its windows go."""
        reach, going = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
        for step in range(1, WINDOW - PHRASE + 1):
            going = going[room[going] >= step]
            going = going[hashes[at[going] + way * step] == self._words[place[going] + way * step]]
            reach[going] = step
        return reach


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, finder = None, None
    for keys, docs in _each_shard(batches, "passage"):
        if keys is not held:
            held, finder = keys, PassageFinder([p for k in keys for p in k.cast(pa.binary()).to_pylist()])
        begin = 0
        for texts in pieces(docs.column("text")):
            hashes, bounds = hashed_words(texts)
            gone = finder.shared(hashes, bounds)
            begins = np.zeros(len(gone) + 1, dtype=bool)
            begins[bounds] = True
            starts = np.flatnonzero(gone & (begins[:-1] | ~np.append(False, gone[:-1])))
            sizes = np.add.reduceat(gone, starts, dtype=np.int64) if len(starts) else starts
            own = np.searchsorted(bounds, starts, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts - bounds[own]), pa.array(sizes)], ["start", "length"])
            removed = pa.ListArray.from_arrays(np.searchsorted(starts, bounds).astype(np.int32), spans)
            ids = docs.column("doc_id").slice(begin, len(texts)).cast(pa.int64())
            begin += len(texts)
            kept = pa.array(kept_texts(texts, bounds, gone), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), removed, kept], ["doc_id", "n_words", "removed", "text"])


def _streamed(docs: DataFrame, keys: DataFrame, key: str, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` over each shard's ``keys`` and, after them, its documents."""
    both = docs.unionByName(keys.select("shard", key), allowMissingColumns=True)
    return both.repartition("shard").sortWithinPartitions("shard", F.col(key).isNull()).mapInArrow(work, schema)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its ``text`` without words that recurring windows cover.

    The words left are joined by single spaces.  ``removed`` lists the removed
    stretches by the number of their first word, and ``n_words`` counts all words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(size // SHARD_BYTES + 1)).alias("shard"), "doc_id", "text")
    phrases = dealt.select("shard", "text").mapInArrow(_phrases, "shard long, phrase long")
    phrases = written(phrases.groupBy("phrase", "shard").agg(F.count("*").alias("places")), "phrases")
    often = phrases.groupBy("phrase").agg(F.sum("places").alias("all")).where("all > 1").select("phrase")
    recurring = written(phrases.join(often, "phrase").select("shard", "phrase"), "recurring-phrases")
    found = _streamed(dealt, recurring, "phrase", _stretches, "text string")
    stretches = written(found.withColumn("stretch", F.monotonically_increasing_id()), "stretches")
    windows = stretches.mapInArrow(_windows, "window long, stretch long").groupBy("window").agg(F.count("*").alias("places"), F.min("stretch").alias("stretch"))
    confirmed = windows.where("places > 1").groupBy("stretch").agg(F.collect_list("window").alias("windows"))
    passages = stretches.join(confirmed, "stretch").select("text", "windows").mapInArrow(_passages, "passage string, phrases array<long>")
    passages = written(passages.withColumn("number", F.monotonically_increasing_id()), "passages")
    # A shard gets each passage once, however many of its documents hold it.
    needed = passages.select("number", F.explode("phrases").alias("phrase")).join(recurring, "phrase").select("shard", "number").distinct()
    return _streamed(dealt, needed.join(passages, "number"), "passage", _cleaned, CLEANED_SCHEMA)
