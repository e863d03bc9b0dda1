"""Frequent pair counting against a brute-force count."""

import itertools
from collections import Counter

import numpy as np

from cadence.operators import cooccurrence
from cadence.operators.cooccurrence import frequent_pairs, pairs_with


def test_frequent_pairs_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = set()
    for b in range(60):
        size = 600 if b == 0 else int(rng.integers(1, 25))  # one huge basket
        for item in rng.choice(80, size=min(size, 80), replace=False):
            rows.add((b, int(item)))
        if b % 3 == 0:
            rows.add((b, 999))  # a hot item
    df = spark.createDataFrame(sorted(rows), "b int, i int")
    got = {(r.item_a, r.item_b): r.n_baskets for r in frequent_pairs(df, "b", "i", 5, block=16).collect()}
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    cnt = Counter()
    for items in baskets.values():
        for a, c in itertools.combinations(sorted(items), 2):
            cnt[(a, c)] += 1
    assert got == {p: n for p, n in cnt.items() if n >= 5}


def test_tasks_return_only_pairs_that_can_be_best(spark, monkeypatch):
    """An item in every basket, ties, and more pairs than a task holds at once."""
    monkeypatch.setattr(cooccurrence, "CHUNK", 500)
    monkeypatch.setattr(cooccurrence, "MOST_ROWS", 2000)
    rng = np.random.default_rng(12)
    rows = {(b, int(i)) for b in range(200) for i in [0, *rng.integers(1, 150, 20)]}
    found = pairs_with(spark.createDataFrame(sorted(rows), "b int, i int"), spark.createDataFrame([(i,) for i in range(60)], "i int"), "b", "i", 2, most=3).collect()
    baskets = {}
    for b, i in rows:
        baskets.setdefault(i, set()).add(b)
    for a in range(60):
        scores = {c: len(baskets[a] & own) / (len(baskets[a]) * len(own)) ** 0.5 for c, own in baskets.items() if c != a and len(baskets[a] & own) >= 2}
        best = sorted(scores, key=lambda c: (-round(scores[c], 6), c))[:3]
        got = {r.item_b: r.n_baskets for r in found if r.item_a == a}
        assert set(best) <= set(got) and all(n == len(baskets[a] & baskets[c]) for c, n in got.items())
    assert len(found) < 60 * 3 * 4
