"""Removal of recurring passages against a count of every window."""

import random
from collections import Counter

from ledgerlens.llm.passages import WINDOW, remove_repeated_passages
from ledgerlens.llm.runtime import ready
from tests.llm.test_texts import edited, prose


def without_recurring(texts):
    """Per text: its words, and those that no window found twice covers."""
    docs = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in docs for i in range(len(w) - WINDOW + 1))
    out = []
    for words in docs:
        kept = list(words)
        for i in range(len(words) - WINDOW + 1):
            if seen[tuple(words[i : i + WINDOW])] > 1:
                kept[i : i + WINDOW] = [None] * WINDOW
        out.append((len(words), b" ".join(w for w in kept if w is not None).decode()))
    return out


def cleaned(spark, texts):
    docs = ready(spark).createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, removed int")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, row in rows.items():
        words, gone = (texts[i] or "").split(), set()
        for span in row.removed:
            gone |= set(range(span.start, span.start + span.length))
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)
    return [(rows[i].n_words, rows[i].text) for i in range(len(texts))]


def test_passages_match_a_count_of_every_window(spark):
    rng = random.Random(6)
    shared = [prose(900 + k, n) for k, n in enumerate((34, 35, 36, 60, 300))]
    texts = [None, "", " \t", "one two", prose(1, 35), prose(1, 35) + " end", prose(2, 34), prose(2, 34)]
    for k in range(40):
        parts = [prose(k, rng.randrange(40)), *rng.sample(shared, 2), prose(k + 50, rng.randrange(40))]
        texts.append("\n ".join(parts))
    # Parts of passages, near copies, and texts that repeat themselves with short periods.
    texts += [" ".join(shared[4].split()[k : k + 50]) for k in range(0, 250, 40)]
    texts += [edited(prose(77, 400), k, 6) for k in range(12)]
    texts += ["la " * 36, "la " * 35, "do re mi " * 500, "do re mi fa " * 30 + prose(3, 20), prose(8, 45) * 2]
    assert cleaned(spark, texts) == without_recurring(texts)


def test_long_and_repeated_texts(spark):
    long = prose(5, 60_000)
    texts = [long, " ".join(long.split()[20_000:45_000]), prose(6, 50), "x" * 300_000]
    assert cleaned(spark, texts) == without_recurring(texts)
    docs = ready(spark).createDataFrame([(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50))], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_passages(docs).collect()) == [(1, ""), (1, ""), (2, prose(2, 50))]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
