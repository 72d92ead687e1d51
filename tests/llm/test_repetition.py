"""Runs of repeated words against a search of every period, on random and odd texts."""

import random

import numpy as np

from ledgerlens.llm.repetition import collapse_runs, find_runs
from ledgerlens.llm.run_grammar import RunGrammar
from ledgerlens.llm.runtime import ready
from ledgerlens.llm.words import hashed_words


def runs_of(words, least=12):
    """Every stretch in which words ``p`` apart are the same, for each ``p``; the smallest counts."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[p:])] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i + p - start >= max(least, 2 * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted((a, b, p) for (a, b), p in found.items())


def random_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(120))]
    if len(words) > 20 and rng.random() < 0.6:
        at, period = rng.randrange(len(words)), rng.randrange(1, 15)
        words = words[:at] + [words[min(at + i % period, len(words) - 1)] for i in range(len(words) - at)]
    return words


def test_runs_match_a_search_of_every_period():
    rng = random.Random(3)
    for _ in range(150):
        texts = [random_words(rng) for _ in range(rng.randrange(1, 6))]
        hashes, bounds = hashed_words([" ".join(w).encode() for w in texts])
        expected = [[a + at, b + at, p] for w, at in zip(texts, bounds.tolist()) for a, b, p in runs_of(w)]
        assert find_runs(hashes, bounds).tolist() == expected


def test_grammar_compares_any_two_places():
    rng = np.random.default_rng(2)
    text = np.concatenate([[90], rng.integers(2, size=200), np.tile([0, 1, 1], 100), rng.integers(3, size=100), np.zeros(90, int), [91]])
    a, b = rng.integers(1, len(text) - 1, size=(2, 3000))
    a, b = a[a != b], b[a != b]
    grammar, whole = RunGrammar(text), text.tolist()
    for i, j, ahead, behind in zip(a.tolist(), b.tolist(), grammar.ahead(a, b).tolist(), grammar.behind(a, b).tolist()):
        assert whole[i : i + ahead] == whole[j : j + ahead] and whole[i + ahead] != whole[j + ahead]
        assert whole[i - behind : i] == whole[j - behind : j] and whole[i - behind - 1] != whole[j - behind - 1]


def test_collapsed_texts(spark):
    song = "la la " * 3_000 + "end"
    texts = [None, "", " \n\t", "one two", song, "x y z " * 4 + "q", "é b " * 12, "a " * 11, "w\n" * 12]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, song, "clash")]
    docs = ready(spark).createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows) and sum(r.doc_id == 4 for r in found) == 2
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.text) for r in found}
    nothing = (0, [], "")
    assert got[0] == got[1] == got[2] == nothing and got[3] == (2, [], "one two")
    assert got[4] == (6_001, [(0, 6_000, 1)], "la end") and got[5] == (13, [(0, 12, 3)], "x y z q")
    assert got[6] == (12, [(0, 12, 1)], "é b") and got[7][1:] == ([], " ".join("a" * 11)) and got[8] == (12, [(0, 12, 1)], "w")
    assert collapse_runs(docs.limit(0)).count() == 0
