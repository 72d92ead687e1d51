"""Text operators against brute force and on odd rows."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm import toxicity
from ledgerlens.llm.licences import TEMPLATES, LicenceScanner, find_licences
from ledgerlens.llm.line_dedup import remove_boilerplate
from ledgerlens.llm.mixing import mix, mixed_documents
from ledgerlens.llm.quality import classify_quality, learn_accuracies
from ledgerlens.llm.runtime import ready, sampled
from ledgerlens.llm.text_dedup import link_similar, similar_documents, without_near_duplicates
from ledgerlens.llm.toxicity import held_out, learn_lexicon, score_documents, toxicity_column

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "mi", "tru") for b in ("la", "ne", "so", "dri") for c in ("n", "r", "st", "l")]


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def frame(spark, texts, sources=None):
    return ready(spark).createDataFrame([(i, t, "en", sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def edited(text, seed, changes):
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    return " ".join(words)


def test_similar_documents_match_brute_force(spark):
    texts = [None, "", " \n\t", "one two", "ONE  two", "one two three", "x" * 200_000, prose(1) * 300, prose(1) * 300]
    for seed in range(12):
        base = prose(seed, 120)
        texts += [base, base.upper(), *(edited(base, seed * 9 + k, k) for k in range(1, 5))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts)
    kept = without_near_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [i for i, (_, c) in enumerate(brute_components(texts)) if c == i]
    assert kept.columns == frame(spark, texts).columns
    assert similar_documents(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_with_repeated_ids(spark):
    one, two, three = prose(1), prose(2), prose(3)
    rows = [(1, one), (1, one), (2, one), (2, two), (3, two.upper()), (4, None), (4, None), (5, three), (5, three + " end")]
    docs = ready(spark).createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, one), (2, two), (4, None), (5, three)]


def test_sides_compare_only_across():
    sets = [np.arange(20, dtype=np.uint64)] * 4
    assert link_similar(sets).tolist() == [0, 0, 0, 0]
    assert link_similar(sets, np.array([0, 0, 0, 0])).tolist() == [0, 1, 2, 3]
    assert link_similar(sets, np.array([0, 1, 0, 1])).tolist() == [0, 0, 0, 0]


def test_boilerplate_goes_and_copies_stay(spark):
    footer, copied = "Read more on our site", "\n".join(prose(s, 12) for s in range(6))
    texts = ["\n".join([prose(100 + i, 9) for _ in range(i + 1)] + ["", footer]) for i in range(20)] + [copied] * 20 + [None, "", footer]
    sources = [f"site{i % 10}" for i in range(40)] + [None, "site1", "site2"]
    rows = {r.doc_id: r for r in remove_boilerplate(frame(spark, texts, sources)).collect()}
    for i, text in enumerate(texts):
        lines = None if text is None else text.split("\n")
        left = [] if text == footer else lines and [x for x in lines if x != footer]
        assert rows[i].text == (None if text is None else "\n".join(left))
        assert rows[i].removed_lines == (0 if text is None else len(lines) - len(left))
    assert remove_boilerplate(frame(spark, texts, sources).limit(0)).count() == 0


def test_boilerplate_on_pages_of_one_length(spark):
    # The footer is on six sites, with one page of two lines each; the copied text is on six sites too, in near copies.
    footer, copied = "All rights reserved by the owners", [prose(s, 30) for s in range(6)]
    texts = [f"{prose(200 + i, 30)}\n{footer}" for i in range(6)] + ["\n".join([*copied, f"copy {i}"]) for i in range(6)]
    rows = {r.doc_id: r for r in remove_boilerplate(frame(spark, texts, [f"site{i % 6}" for i in range(12)])).collect()}
    assert [rows[i].removed_lines for i in range(12)] == [1] * 6 + [0] * 6
    assert rows[0].text == prose(200, 30)


def targets(sizes, weights=(5, 2, 1)):
    """Share out all words by weight again and again, fixing each source that reaches three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while len(fixed) < len(names):
        free = [s for s in names if s not in fixed]
        share = (total - sum(fixed.values())) / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > 3 * sizes[s]]
        if not over:
            return fixed | {s: share * weight[s] for s in free}
        fixed |= {s: 3.0 * sizes[s] for s in over}
    return fixed


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    sources = [rng.choice(["big"] * 12 + ["a", "É", "z", None, "tiny"]) for _ in range(1500)]
    texts = [None if i % 97 == 0 else prose(i, rng.randrange(0, 60)) for i in range(1500)]
    docs = frame(spark, texts, sources)
    rows = mix(docs).collect()
    sizes = {}
    for r in rows:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    for source, target in targets(sizes).items():
        own = [r for r in rows if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * max(target, 1) and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 60
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in mix(docs.repartition(7)).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mix(docs.limit(0)).count() == 0 and mix(frame(spark, [None, ""])).count() == 2


def test_mixing_stays_in_the_jvm(spark):
    plan = mix(frame(spark, [prose(1)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_toxicity_learns_disguises_and_exceptions(spark):
    # Invented insults, one of them harmless in a fixed phrase.
    rng, rows = random.Random(2), []
    for i in range(400):
        text, toxic = prose(i, 40), i % 4 == 0
        if toxic:
            text += " you " + " ".join(rng.choices(["grobblenik", "snarfhead"], k=3))
        elif i % 4 == 1:
            text += " snarfhead valley is nice"
        rows.append((i, text, int(toxic)))
    lexicon = learn_lexicon(ready(spark).createDataFrame(rows, "doc_id long, text string, toxic int"))
    probes = ["a gr0bblen1k and a grobblеnik, snarfhead!", "we saw snarfhead valley and " + prose(5, 30), "", None, prose(7)]
    scores = [r[0] for r in spark.createDataFrame([(p,) for p in probes], "text string").select(toxicity_column("text", lexicon)).collect()]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.5 and scores[2] == scores[3]
    assert learn_lexicon(spark.createDataFrame([], "doc_id long, text string, toxic int")).entries == {}


def test_lexicon_equals_a_count_of_all_words_and_pairs(spark, monkeypatch):
    # Made-up texts with an invented insult; a NULL, an empty text, a repeated row and a row without a label among them.
    ending = lambda i: "you snarfhead" if i % 3 == 0 else "snarfhead valley" if i in (1, 4, 7, 10) else ""
    rows = [(i, f"{prose(i, 12)} {ending(i)}", int(i % 3 == 0)) for i in range(60)]
    rows += [(60, None, 1), (61, "", 0), (3, rows[3][1], 1), (62, "snarfhead again", None)]
    found = {0: Counter(), 1: Counter()}
    for _, text, toxic in rows[:-1]:
        said = toxicity.words(text)
        own = {f" {w[:n]}" for w in said for n in range(4, 10) if n <= len(w)} | {f" {w} " for w in said}
        found[toxic].update(own | {f" {a}  {b} " for a, b in zip(said, said[1:])})
    sizes = [sum(r[2] == t for r in rows) for t in (0, 1)]
    odds = {e: math.log((found[1][e] + 0.5) / (sizes[1] + 1)) - math.log((found[0][e] + 0.5) / (sizes[0] + 1)) for e in found[0] | found[1]}
    telling = {e: w for e, w in odds.items() if "  " not in e and found[1][e] >= 4 and w >= 2}
    stems = tuple({e.rstrip() for e in telling})
    harmless = {e for e, w in odds.items() if e.endswith(" ") and found[0][e] >= 4 and w <= 0.5 and any(f" {word}".startswith(stems) for word in e.split())}

    counted, write = [], toxicity.written
    monkeypatch.setattr(toxicity, "written", lambda df, job: counted.append(write(df, job)) or counted[-1])
    entries = learn_lexicon(ready(spark).createDataFrame(rows, "doc_id long, text string, toxic int")).entries
    assert entries == pytest.approx(telling | dict.fromkeys(harmless, 0.0)) and " snarfhead  valley " in harmless
    # Pairs aren't counted with the single words, as most of them have no word that begins like an entry.
    assert counted[0].where("entry like '%  %'").isEmpty()


def test_texts_are_not_shuffled_to_their_labels(spark, monkeypatch):
    # Made-up rows: a document that comes twice, labels that come twice, are NULL or have no document.
    rows = [(i, f"{prose(i, 12)} {'you snarfhead' if i % 3 == 0 else ''}") for i in range(90)]
    docs = ready(spark).createDataFrame([*rows, rows[3]], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, None if i == 5 else int(i % 3 == 0)) for i in [*range(120), 6, 6]], "doc_id long, toxic int")
    samples, count = [], toxicity._document_counts
    monkeypatch.setattr(toxicity, "_document_counts", lambda sample, features: samples.append(sample) or count(sample, features))
    for most in (1_000, 40):
        joined, apart = learn_lexicon(docs.join(labels, "doc_id"), most), learn_lexicon(labels, most, docs)
        assert apart.entries == joined.entries and joined.entries
        assert apart.coefficients == pytest.approx(joined.coefficients)
    samples.clear()
    score_documents(docs, labels)
    assert "strategy=broadcast" in samples[0]._jdf.queryExecution().optimizedPlan().toString()


def test_toxicity_on_held_out_labels(spark, data_root):
    base = f"{data_root}/sf0.1"
    docs, labels = (ready(spark).read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    known = docs.join(labels, "doc_id")
    lexicon = learn_lexicon(known.where(~held_out("doc_id")))
    rows = known.where(held_out("doc_id")).select(toxicity_column("text", lexicon).alias("s"), "toxic").collect()
    caught = [r.s >= 0.7 for r in rows if r.toxic == 1]
    wrong = [r.s >= 0.7 for r in rows if r.toxic == 0]
    assert sum(caught) / len(caught) > 0.9 and sum(wrong) / len(wrong) < 0.01


def test_licences(spark):
    long = TEMPLATES[2][1]
    wrapped = "\n".join(re.findall(r".{1,70}(?:\s|$)", long.lower()))
    texts = [f"{prose(1)}\nReleased under the MIT License.\n{prose(2)}", f"{prose(3)}\n{wrapped}\n{prose(4)}", prose(5), "", None, "License", "License " * 50_000]
    rows = {r.doc_id: r for r in find_licences(frame(spark, texts)).collect()}
    assert [rows[i].licence for i in range(7)] == ["MIT", "MIT", None, None, None, None, None]
    assert (rows[0].score, rows[0].first_line, rows[0].last_line) == (1.0, 1, 1)
    assert rows[1].score > 0.95 and rows[1].first_line == 1


def test_licences_within_lines(spark):
    apache = "Copyright 2024 Example Ltd. Licensed under the Apache License, Version 2.0. See our site for more."
    texts = [apache, f"{prose(1)} {apache} {prose(2)}", f"{prose(3)} Released under the MIT License. {prose(4)}\n{apache}", f"{TEMPLATES[2][1]} {prose(5)} {TEMPLATES[3][1]}"]
    rows = [(r.doc_id, r.licence, r.first_line) for r in find_licences(frame(spark, texts)).collect()]
    assert sorted(rows) == [(0, "Apache-2.0", 0), (1, "Apache-2.0", 0), (2, "Apache-2.0", 1), (2, "MIT", 0), (3, "ISC", 0), (3, "MIT", 0)]


def test_each_template_is_told_from_its_relatives():
    scanner = LicenceScanner()
    for licence, text, _ in TEMPLATES:
        found = [m.licence for m in scanner.find(f"{prose(1)} {text} {prose(2)}".encode())]
        assert found == [licence], (licence, text[:80], found)
    for other in ("Licensed under the Apache License, Version 1.1.", "Licensed under the Example Public License, version 3."):
        assert scanner.find(other.encode()) == []


def test_accuracies_are_recovered():
    rng = np.random.default_rng(1)
    truth, right = rng.random(40_000) < 0.7, np.array([0.95, 0.8, 0.7, 0.6])
    votes = np.where(rng.random((40_000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, found = learn_accuracies(patterns, counts)
    assert np.abs(found - right).max() < 0.05


def test_quality_agrees_with_labels(spark, sf01):
    docs, labels = (ready(spark).read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = classify_quality(docs).join(labels, "doc_id").select("keep", "quality").collect()
    good = [r.keep for r in rows if r.quality == 1]
    bad = [r.keep for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.15
    odd = classify_quality(frame(spark, [None, "", "x" * 100_000])).collect()
    assert [r.keep for r in odd[:2]] == [False, False] and classify_quality(docs.limit(0)).count() == 0


def test_samples_of_any_share(spark):
    ids = ready(spark).range(200_000)
    assert ids.where(sampled("id", 50, 40)).count() == 200_000
    for most, rows in ((20_000, 200_000), (5_000, 50_000_000)):
        expected = 200_000 * most / rows
        assert abs(ids.where(sampled("id", most, rows)).count() - expected) <= 5 * expected**0.5
    # With a made-up count of 10^12 documents the share is small, but not 0.
    least = ids.selectExpr("min(xxhash64(id)) as h").first().h
    assert (10_000 << 64) // 10**12 > 10**11 and ids.where(sampled("id", 10_000, 10**12)).count() <= 1 and least < 0
