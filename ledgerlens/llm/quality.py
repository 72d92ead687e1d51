"""Classifying text quality without labels: a weak-label model and a hashed linear scorer.

Several heuristics vote on each text: 1 for good, 0 for bad, -1 for no opinion.
They overlap and err.  Expectation-maximisation over the counts of vote
patterns estimates how often each is right, and from that how likely each
pattern is to come from a good text.  These likelihoods are the labels of a
linear scorer over hashed features of words and of their shapes, which also
judges texts on which the heuristics are silent or disagree.

Votes are counted over all documents; the scorer is trained on at most
``TRAINING_DOCUMENTS``, chosen by a hash of their ids.

Defined results: a NULL or empty text has no features and no votes; it is not kept.
If there are no texts, or all vote alike, the votes alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import pieces
from ledgerlens.llm.runtime import sampled, written
from ledgerlens.llm.shingles import word_hashes

TRAINING_DOCUMENTS = 10_000
#: Score from which a text is kept.
THRESHOLD = 0.5
#: Length of the scorer's hashed feature vectors.
HASHED = 1 << 14

LABELLERS = ["letters", "case", "variety", "repetition", "separators", "word_length"]

_CLASS = np.zeros(256, dtype=np.uint8)
_UPPER, _DIGIT, _SIGN = 1, 2, 4
_CLASS[65:91] = _UPPER
_CLASS[48:58] = _DIGIT
_CLASS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = _SIGN
#: Signs that belong in prose.
_CLASS[[ord(c) for c in ".,;:'\"-()?"]] = 0


def _word_table(text: bytes) -> dict[str, np.ndarray]:
    """Hash, length, and counts of capitals, digits and odd signs of each word."""
    hashes, starts = word_hashes(text)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("hash", "length", "upper", "digit", "sign")}
    raw = np.frombuffer(text, dtype=np.uint8)
    kinds = _CLASS[raw]
    spaces = np.add.reduceat((raw <= 0x20).astype(np.int64), starts)
    count = lambda kind: np.add.reduceat((kinds == kind).astype(np.int64), starts)
    length = np.diff(np.append(starts, len(raw))) - spaces
    return {"hash": hashes, "length": length, "upper": count(_UPPER), "digit": count(_DIGIT), "sign": count(_SIGN)}


def _vote(value: float, good: float, bad: float) -> int:
    """1 on the good side of ``good``, 0 on the bad side of ``bad``, -1 between them."""
    up = good > bad
    return 1 if (value >= good if up else value <= good) else 0 if (value <= bad if up else value >= bad) else -1


def votes(text: bytes) -> list[int]:
    """What each of ``LABELLERS`` says about a text."""
    w = _word_table(text)
    n, letters = len(w["hash"]), max(int(w["length"].sum()), 1)
    if n == 0:
        return [-1] * len(LABELLERS)
    distinct = len(np.unique(w["hash"])) / n
    return [
        _vote(w["sign"].sum() / letters, 0.01, 0.08),
        _vote(w["upper"].sum() / letters, 0.12, 0.4),
        # Long texts repeat their common words, so variety is judged against what their length allows.
        _vote(distinct * np.log2(n + 2) / 4, 0.8, 0.35) if n >= 20 else -1,
        _vote(float((w["hash"][1:] == w["hash"][:-1]).mean()), 0.02, 0.2) if n >= 10 else -1,
        _vote(float((w["length"] == w["sign"]).mean()), 0.01, 0.15),
        _vote(abs(letters / n - 6), 3, 7) if n >= 5 else -1,
    ]


def features(text: bytes) -> np.ndarray:
    """The hashed features present in a text: its words, and the shapes of words beside each other."""
    w = _word_table(text)
    if not len(w["hash"]):
        return np.zeros(0, dtype=np.int32)
    shape = np.minimum(w["sign"], 3) + 4 * np.minimum(w["upper"], 2) + 12 * (w["upper"] == w["length"] - w["sign"]) + 24 * (w["digit"] > 0)
    again = np.append(False, w["hash"][1:] == w["hash"][:-1])
    shape = (shape + 48 * again).astype(np.uint64)
    # Shapes count by how common they are in the text: never, in some words, or in many.
    kinds, counts = np.unique(shape, return_counts=True)
    level = np.digitize(counts / len(shape), [0.02, 0.1, 0.3]).astype(np.uint64)
    shaped = (kinds * np.uint64(4) + level + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    return np.unique(np.concatenate([w["hash"] >> np.uint64(20), shaped]) % np.uint64(HASHED)).astype(np.int32)


def learn_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely each vote pattern is to be good, and each labeller's accuracy on good and on bad texts.

    ``patterns`` has a row of votes for each distinct pattern, ``counts`` how
    often it occurs.  The majority of the votes is the first guess.
    """
    said = patterns >= 0
    good = np.where(said.any(axis=1), (patterns == 1).sum(axis=1) / np.maximum(said.sum(axis=1), 1), 0.5)
    right = np.full((2, patterns.shape[1]), 0.5)
    for _ in range(rounds):
        share = np.clip((good * counts).sum() / max(counts.sum(), 1), 1e-3, 1 - 1e-3)
        for truth, belief in ((1, good), (0, 1 - good)):
            weight = (belief * counts)[:, None] * said
            right[truth] = ((weight * (patterns == truth)).sum(axis=0) + 1) / (weight.sum(axis=0) + 2)
        likely = [np.where(said, np.where(patterns == t, right[t], 1 - right[t]), 1).prod(axis=1) for t in (0, 1)]
        good = share * likely[1] / (share * likely[1] + (1 - share) * likely[0])
    return good, right


def train_scorer(rows: list[np.ndarray], good: np.ndarray, epochs: int = 60, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer over hashed features, the last one the intercept, by gradient descent with momentum-free AdaGrad steps."""
    sizes = np.array([len(r) for r in rows])
    owner, at = np.repeat(np.arange(len(rows)), sizes), np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int64)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))
    weights, seen = np.zeros(HASHED + 1), np.full(HASHED + 1, 1e-8)
    for _ in range(epochs):
        margin = np.bincount(owner, weights[at], len(rows)) * scale + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good) / max(len(rows), 1)
        slope = np.append(np.bincount(at, (error * scale)[owner], HASHED), error.sum()) + decay * weights
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def score(text: bytes, weights: np.ndarray) -> float:
    """How likely a text is to be good."""
    at = features(text)
    if not len(at):
        return 0.0
    return float(1 / (1 + np.exp(-np.clip(weights[at].sum() / np.sqrt(len(at)) + weights[-1], -30, 30))))


def votes_column(text: Column | str) -> Column:
    """The labellers' votes on a text column."""

    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([votes(t) for piece in pieces(texts) for t in piece], pa.list_(pa.int32()))

    return F.arrow_udf(vote, "array<int>")(text)


def features_column(text: Column | str) -> Column:
    """The hashed features of a text column."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t) for piece in pieces(texts) for t in piece], pa.list_(pa.int32()))

    return F.arrow_udf(hashed, "array<int>")(text)


def quality_column(text: Column | str, weights: np.ndarray) -> Column:
    """The quality score of a text column, from 0 to 1."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([score(t, weights) for piece in pieces(texts) for t in piece], pa.float64())

    return F.arrow_udf(scored, "double")(text)


def learn_scorer(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """The scorer's weights, learned from unlabelled ``docs`` (``doc_id``, ``text``)."""
    voted = written(docs.select("doc_id", votes_column("text").alias("votes")), "quality-votes")
    # At most three votes to the power of the labellers: a small table, whatever the data.
    counted = voted.groupBy("votes").count().orderBy("votes").collect()
    if not counted:
        return np.zeros(HASHED + 1)
    patterns = np.array([r.votes for r in counted])
    good, _ = learn_accuracies(patterns, np.array([r["count"] for r in counted], dtype=float))
    belief = {tuple(r.votes): g for r, g in zip(counted, good)}
    chosen = docs.where(sampled("doc_id", most, sum(r["count"] for r in counted)))
    rows = chosen.select(features_column("text").alias("at"), votes_column("text").alias("votes")).collect()
    return train_scorer([np.array(r["at"], dtype=np.int32) for r in rows], np.array([belief[tuple(r["votes"])] for r in rows]))


def classify_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score`` and ``keep``, by a scorer learned from ``docs`` themselves."""
    weights = learn_scorer(docs.select("doc_id", "text"))
    return docs.withColumn("quality_score", quality_column("text", weights)).withColumn("keep", F.col("quality_score") >= THRESHOLD)
