"""Vector codes against plain k-means over all parts."""

import math
import random

import numpy as np
import pytest

import wattline.llm.vector_codes as V


def brute(rows, parts=8, entries=16, rounds=6):
    kept = sorted((k, v) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    x = np.array([[math.floor(4096 * c) for c in v] for _, v in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        far = ((x[:, :, None] - books[None]) ** 2).sum(3)
        return far.argmin(2), far.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = x[codes[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)
    codes, error = nearest()
    return sorted((k, tuple(map(int, c)), int(e)) for (k, _), c, e in zip(kept, codes, error, strict=True)), books


def check(spark, rows, width):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, codes string, rows int")
    found = V.compress_vectors(docs, ["vec_id"])
    expected, books = brute([(k, v and [None if c is None else float(np.float32(c)) for c in v]) for k, v in rows])
    assert sorted((r.vec_id, tuple(r.codes), r.error) for r in found.rows.collect()) == expected
    assert (found.codebooks == books).all()


def test_matches_plain_rounds(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(9)]
    rows = [(k * 3, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for k in range(1500)]
    rows += [(k, [0.25] * 16) for k in range(10_000, 10_400)]
    rows += [(k, [rng.choice([0, 1, 2]) / 4096 for _ in range(16)]) for k in range(20_000, 20_200)]
    rows += [(1, None), (2, [None] * 16), (4, [float("nan")] * 16), (5, [0.1] * 15 + [float("inf")])]
    check(spark, rows, 16)


def test_few_and_no_vectors(spark):
    check(spark, [(k, [k / 7] * 8) for k in range(5)], 8)
    check(spark, [(1, [0.5] * 8)], 8)
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert V.compress_vectors(none, ["vec_id"]).rows.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        V.compress_vectors(spark.createDataFrame([(1, [0.5] * 9)], none.schema), ["vec_id"])


def test_most_balls_are_owned_whole():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (8, 16, 4))
    points = centres[:, rng.integers(0, 16, 4096)] + rng.integers(-90, 90, (8, 4096, 4))
    trees = V._plant(points)
    assert (trees.total[:, -1, -1] == 4096).all() and (trees.total[:, -1, :-1] == points.sum(1)).all()
    sums, left = V._walk(trees, centres)
    assert sums[:, :, -1].sum() > 0.8 * 8 * 4096 and left.any(2).sum() < 0.2 * left[:, :, 0].size
