"""Embedding operators and connected components against brute force."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import linked_roots
from ledgerlens.llm.components import components
from ledgerlens.llm.runtime import ready
from ledgerlens.llm.vector_dedup import near_duplicates
from ledgerlens.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, rep long"


def vectors():
    rng = np.random.default_rng(8)
    base = rng.standard_normal((60, 32))
    rows = [base[i % 60] + rng.standard_normal(32) * (0.05 + 0.3 * (i % 3 == 0)) for i in range(400)] + [base[0]] * 30 + [base[0] * 2]
    rows = [np.float32(r).tolist() for r in rows]
    # A NULL vector, zeros, and components that can't be compared.
    return rows + [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]


def cosines(rows):
    good = [i for i, r in enumerate(rows) if r and any(r) and all(x is not None and np.isfinite(x) for x in r)]
    x = np.array([rows[i] for i in good], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    return good, x @ x.T


def test_near_duplicates_match_brute_force(spark):
    rows = vectors()
    good, near = cosines(rows)
    near = near >= 0.9
    np.fill_diagonal(near, False)
    root = linked_roots(len(good), *np.nonzero(near))
    want = {i: (0, i) for i in range(len(rows))} | {good[k]: (int(near[k].sum()), good[root[k]]) for k in range(len(good))}
    frame = ready(spark).createDataFrame([(i, r, 0) for i, r in enumerate(rows)], SCHEMA)
    got = {r.vec_id: r for r in near_duplicates(frame, recall=0.9999).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert near_duplicates(frame.limit(0)).count() == 0


def test_nearest_match_brute_force(spark):
    rows = vectors()
    good, near = cosines(rows)
    np.fill_diagonal(near, -np.inf)
    frame = ready(spark).createDataFrame([(i, r, 0) for i, r in enumerate(rows)], SCHEMA)
    got = {}
    for r in nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    want = {}
    for k, i in enumerate(good):
        if i % 50 == 0:
            best = np.lexsort((good, -np.round(near[k], 12)))[:5]
            want[i] = [(good[j], round(float(near[k, j]), 9)) for j in best]
    same = sum(len(set(got[i]) & set(want[i])) for i in want)
    assert got.keys() == want.keys() and same >= 0.95 * 5 * len(want)
    few = nearest(frame.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0)
    assert few.count() == 2 and nearest(frame.limit(0), F.lit(True)).count() == 0


def test_components(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5), (7, None)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    kept = [(a, b) for a, b in pairs if b is not None and a != b]
    root = linked_roots(1100, *np.array(kept).T)
    assert got == {i: int(root[i]) for pair in kept for i in pair}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
