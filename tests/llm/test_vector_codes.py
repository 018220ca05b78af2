"""Vector codes against a plain rewrite of the rounds, on clustered and odd vectors."""

import numpy as np
import pytest

from martlake.llm import vector_codes


def _plain(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks of (id, vector) rows, one vector at a time."""
    width = -(-max(len(v) for _, v in rows) // parts) * parts
    whole = {i: [int(np.floor(4096.0 * x)) for x in v] + [0] * (width - len(v)) for i, v in rows}
    step, out = width // parts, {i: ("", 0) for i in whole}
    books = []
    for p in range(0, width, step):
        points = {i: v[p:p + step] for i, v in whole.items()}
        book = [points[i] for i in sorted(points)[:entries]]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(book))

        for _ in range(rounds):
            chosen = {i: nearest(v)[1] for i, v in points.items()}
            book = [[sum(x) // len(x) for x in zip(*own)] if (own := [points[i] for i in points if chosen[i] == k]) else c
                    for k, c in enumerate(book)]
        for i, v in points.items():
            error, k = nearest(v)
            out[i] = (out[i][0] + f"{k:02x}", out[i][1] + error)
        books.append(book)
    return out, books


@pytest.mark.parametrize("width,count", [(16, 1500), (8, 30), (13, 9), (40, 300)])
def test_codes_equal_a_plain_version(spark, monkeypatch, width, count):
    monkeypatch.setattr(vector_codes, "CHUNK_COMPONENTS", 5000)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(12, width))
    vectors = centres[rng.integers(0, 12, count)] + rng.normal(size=(count, width)) * 0.02
    vectors[: count // 3] = vectors[0]  # one large group of equal vectors
    rows = [(int(i) * 3, v.tolist()) for i, v in zip(rng.permutation(count), vectors)]
    rows += [(10_001, [0.5] * (width - 3)), (10_002, [])]
    odd = [(-1, None), (-2, [None] + [0.1] * (width - 1)), (-3, [float("nan")] * width), (-4, [float("-inf")] * 2 * width)]
    df = spark.createDataFrame([(i, v, "x", i % 5) for i, v in rows + odd],
                               "vec_id long, embedding array<double>, code string, error long").repartition(3)
    table, books = vector_codes.compress_vectors(df)
    expected, plain_books = _plain(rows)
    assert books.tolist() == plain_books
    got = table.collect()
    assert {r.vector.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(rows)
    assert {r.vector.code for r in got} == {"x"}


def test_tables_without_vectors_and_extreme_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None)], schema))[0].count() == 0
    table, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [1e30] * 8), (1, [-1e30] * 8), (None, [0.0] * 8)], schema))
    assert sorted(r.error for r in table.collect()) == [0, 0, 0] and books.shape == (8, 3, 1)


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)], dtype=np.int64)
    path = grid[vector_codes.hilbert_order(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).mean() > 0.95
    assert sorted(map(tuple, path)) == sorted(map(tuple, grid))


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(3)
    for _ in range(200):
        entries = rng.integers(-20, 20, (9, 3))
        rows = rng.integers(-20, 20, (5, 3)) // rng.integers(1, 9)
        near = ((rows[:, None] - entries) ** 2).sum(axis=2)
        listed = vector_codes.shortlists(rows.min(axis=0)[None], rows.max(axis=0)[None], entries)[0]
        assert listed[(near == near.min(axis=1)[:, None]).any(axis=0)].all()
