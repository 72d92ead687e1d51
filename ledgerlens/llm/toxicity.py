"""Scoring texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits standing for letters become plain ones.  Lexicon entries are word
beginnings and whole words with weights; exception phrases, of one or two
words, are entries without weight.  An Aho-Corasick automaton finds them all in
one pass.  Of entries that begin at the same place the longest counts, so an
exception takes the place of the entry inside it.  The summed weight and the
weight per word give the score.

The lexicon, its exceptions and the score's coefficients are learned from
labelled documents; at most ``TRAINING_DOCUMENTS`` of them are used, chosen by a
hash of their ids.

Defined results: a NULL or empty text has no matches and gets the lowest score.
Without any labelled toxic or any clean document there is nothing to learn, and
every score is 0.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.runtime import sampled, written

#: Most labelled documents that a lexicon is learned from.
TRAINING_DOCUMENTS = 20_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Documents whose candidates are counted together, before Spark adds them up.
COUNTED_TOGETHER = 64
#: Documents of a class an entry must be found in.
SUPPORT = 4
#: Least log-odds of a lexicon entry, and most of an exception.
TOXIC_ODDS, HARMLESS_ODDS = 2.0, 0.5
#: Lengths of the word beginnings that may become entries.
STEMS = range(4, 10)

#: Letters of other alphabets that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h", "ԁ": "d",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ⅼ": "l",
}
#: Digits and signs written in place of letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}

_FOLDED = str.maketrans(HOMOGLYPHS | SUBSTITUTIONS)
_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    """The folded words of a text."""
    return _WORD.findall((text or "").lower().translate(_FOLDED))


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the coefficients of the score.

    In an entry every word has a space before it; one after it says that the word ends there.
    """

    entries: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-math.inf, 0.0, 0.0)

    @functools.cached_property
    def _automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            automaton.add_word(entry, weight)
        automaton.make_automaton()
        return automaton

    def signals(self, text: str | None) -> tuple[float, float]:
        """The summed weight of a text's matches, and that weight per hundred words; both damped."""
        found = words(text)
        if not found or not self.entries:
            return 0.0, 0.0
        weight = sum(w for _, w in self._automaton.iter_long(f" {'  '.join(found)} "))
        return math.log1p(weight), math.log1p(100 * weight / len(found))

    def score(self, signals: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 for rows of signals."""
        return 1 / (1 + np.exp(-np.clip(self.coefficients[0] + signals @ np.array(self.coefficients[1:]), -500, 500)))


def _singles(text: str | None) -> set[str]:
    """The beginnings of a text's words, and its whole words."""
    found = set(words(text))
    return {f" {w[:n]}" for w in found for n in STEMS if n <= len(w)} | {f" {w} " for w in found}


def _beginning_with(stems: set[str]) -> Callable[[set[str]], set[str]]:
    """Finds those of some words that begin with one of ``stems``."""
    lengths = {len(s) for s in stems}
    return lambda found: {w for w in found if any(f" {w}"[:n] in stems for n in lengths)}


def _pairs_around(stems: set[str]) -> Callable[[str | None], set[str]]:
    """Finds the pairs of words in a text of which one begins with one of ``stems``."""
    beginning = _beginning_with(stems)

    def pairs(text: str | None) -> set[str]:
        found = words(text)
        near = beginning(set(found))
        return {f" {a}  {b} " for a, b in zip(found, found[1:]) if a in near or b in near}

    return pairs


def _document_counts(sample: DataFrame, features: Callable[[str | None], set[str]]) -> DataFrame:
    """How many toxic and clean documents have each of their ``features``, if enough of a class have it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_TOGETHER):
                some = batch.slice(start, COUNTED_TOGETHER)
                counts = Counter(), Counter()
                for text, toxic in zip(some.column("text").to_pylist(), some.column("toxic").to_pylist()):
                    counts[bool(toxic)].update(features(text))
                entries = list(counts[0] | counts[1])
                numbers = [pa.array([own[e] for e in entries], pa.int64()) for own in counts]
                yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), numbers[1], numbers[0]], ["entry", "toxic", "clean"])

    counts = sample.mapInArrow(counted, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return counts.where(F.greatest("toxic", "clean") >= SUPPORT)


def _weights(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Entries that mark toxic documents, and the exceptions to them.

    An exception has a word that begins like an entry.  Most pairs of words have
    none, so pairs are counted once the entries are known.
    """
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    singles = written(_document_counts(sample, _singles), "lexicon-counts")
    telling = singles.where((F.col("toxic") >= SUPPORT) & (odds >= TOXIC_ODDS)).select("entry", odds.alias("odds")).collect()
    entries = {r.entry: r.odds for r in telling}
    if entries:
        stems = {e.rstrip() for e in entries}
        harmless = (F.col("clean") >= SUPPORT) & (odds <= HARMLESS_ODDS) & F.col("entry").endswith(" ")
        # Both tables come from a bounded number of documents.
        harmless_words = {r.entry.strip() for r in singles.where(harmless).select("entry").collect()}
        exceptions = [f" {w} " for w in _beginning_with(stems)(harmless_words)]
        exceptions += [r.entry for r in _document_counts(sample, _pairs_around(stems)).where(harmless).select("entry").collect()]
        for entry in exceptions:
            entries.setdefault(entry, 0.0)
    return entries


def _fit_score(signals: np.ndarray, toxic: np.ndarray, steps: int = 50, penalty: float = 1e-2) -> tuple[float, ...]:
    """Coefficients of a logistic score by Newton's method."""
    x = np.column_stack([np.ones(len(signals)), signals])
    at = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (toxic - p) - penalty * at
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(at)), slope)
    return tuple(float(v) for v in at)


def learn_lexicon(labelled: DataFrame, most: int = TRAINING_DOCUMENTS, texts: DataFrame | None = None) -> Lexicon:
    """A lexicon from documents with ``doc_id``, ``text`` and the label ``toxic`` (0 or 1; NULL is left out).

    With ``texts``, a table of ``doc_id`` and ``text``, ``labelled`` needn't hold the texts.
    """
    known = labelled.where("toxic is not null")
    if texts is None:
        sample = known.where(sampled("doc_id", most, known.count()))
    else:
        ids = texts.select("doc_id")
        chosen = known.join(ids, "doc_id", "left_semi").where(sampled("doc_id", most, known.join(ids, "doc_id").count()))
        # The sample has about ``most`` labels at any size, so they go to the texts and no text is shuffled.
        sample = texts.join(F.broadcast(chosen), "doc_id")
    sample = sample.select("text", "toxic").cache()
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon()
    lexicon = Lexicon(_weights(sample, toxic, clean))
    rows = sample.select(signals_column("text", lexicon).alias("s"), "toxic").select("s.*", "toxic").toPandas()
    sample.unpersist()
    return Lexicon(lexicon.entries, _fit_score(rows[["weight", "density"]].to_numpy(), rows["toxic"].to_numpy()))


def signals_column(text: Column | str, lexicon: Lexicon) -> Column:
    """The signals of a text column as a struct of ``weight`` and ``density``."""

    def signals(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [lexicon.signals(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)], ["weight", "density"])

    return F.arrow_udf(signals, "weight double, density double")(text)


def toxicity_column(text: Column | str, lexicon: Lexicon) -> Column:
    """The toxicity of a text column, from 0 to 1."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(lexicon.score(np.array([lexicon.signals(t.as_py()) for t in batch]).reshape(-1, 2)))

    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the third whose labels aren't learned from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``, scored by a lexicon learned from ``labels``.

    ``labels`` has ``doc_id`` and ``toxic``.  Columns of ``docs`` with one of the new names are replaced.
    """
    learned = labels.where(~held_out("doc_id")).select("doc_id", "toxic")
    lexicon = learn_lexicon(learned, texts=docs.select("doc_id", "text"))
    scored = docs.withColumn("held_out", held_out("doc_id")).withColumn("score", toxicity_column("text", lexicon))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
