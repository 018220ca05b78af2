"""Frequent pairs against brute force, with baskets of very different sizes."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from martlake.operators import baskets


def _brute_force(lines, support):
    sets = defaultdict(set)
    for basket, item in lines:
        if basket is not None and item is not None:
            sets[basket].add(item)
    single = Counter(i for s in sets.values() for i in s)
    pairs = Counter(p for s in sets.values() for p in combinations(sorted(s), 2))
    return {(a, b, n, single[a], single[b], len(sets)) for (a, b), n in pairs.items() if n >= support * len(sets)}


def test_pairs_equal_brute_force_with_one_very_large_basket(spark, monkeypatch):
    rng = random.Random(3)
    products = [f"p{i}" for i in range(60)] + ["Ünï", "漢", " p1"]
    for support in (0.01, 0.05, 0.2):
        lines = [(b, products[min(int(rng.expovariate(0.1)), 62)]) for b in range(300) for _ in range(rng.randint(1, 5))]
        lines += [(1000, p) for p in products] + [(1001, p) for p in products[:40]]  # hold nearly every product
        lines += lines[:50] + [(None, "p1"), (5, None), (2000, None)]
        df = spark.createDataFrame(lines, "b long, i string").repartition(3)
        got = {tuple(r) for r in baskets.frequent_pairs(df, "b", "i", support).collect()}
        assert got == _brute_force(lines, support)


def test_large_baskets_emit_no_pairs_of_their_own(spark):
    sets = spark.createDataFrame([(i, ["a"] * n) for i, n in enumerate([2, 2, 3, 3, 500, 400])], "basket long, items array<string>")
    assert [baskets._ordinary_size(sets, n) for n in (0, 1, 2, 3)] == [500, 400, 3, 3]
    empty = spark.createDataFrame([], "b long, i string")
    assert baskets.frequent_pairs(empty, "b", "i", 0.1).count() == 0
