"""Exact search and whitening against plain computations over all pairs."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from reelyard.llm import exact_search, whitening

SCHEMA = "vec_id long, vector array<double>, label string"


def clusters(seed: int = 3, n: int = 700, dimensions: int = 12) -> list[list[float]]:
    """Vectors around a few points, with many exact copies of one."""
    rng = np.random.default_rng(seed)
    middles = rng.integers(-200, 200, (9, dimensions))
    made = middles[rng.integers(0, 9, n)] + rng.integers(-6, 7, (n, dimensions))
    made[n // 2:n // 2 + n // 3] = made[0]
    return made.astype(float).tolist()


def best(rows, queries, k):
    found = []
    for asked, query in queries:
        scores = sorted((-int(np.dot(query, vector)), key) for key, vector in rows if key != asked)[:k]
        found += [(asked, rank + 1, key, -score) for rank, (score, key) in enumerate(scores)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 150])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(exact_search, "BLOCK", block)
    rows = list(enumerate(clusters()))
    odd = [(None, rows[0][1], "x"), (9001, None, "x"), (9002, [1.0, None], "x"), (9003, [float("nan")], "x"), (9004, [float("inf")], "x")]
    short = [(9005, [900.0]), (9006, [])]
    items = spark.createDataFrame([(*row, "x") for row in rows + short] + odd, SCHEMA)
    found = exact_search.top_k(items.filter("vec_id % 7 = 0"), items, k=5)
    filled = [(key, vector + [0.0] * (12 - len(vector))) for key, vector in rows + short]
    assert sorted(map(tuple, found.collect())) == best(filled, [r for r in filled if r[0] % 7 == 0], 5)


def test_most_pairs_of_distant_clusters_are_never_scored():
    points = np.array(clusters(n=600))
    tree = exact_search.CoverTree.of(np.arange(600), points)
    queries = exact_search.CoverTree.of(np.arange(1000, 1020), points[580:], leaf=4)
    found, scored = exact_search.Best(queries, 5), []
    offer = found.offer
    found.offer = lambda start, end, keys, rows: (scored.append((end - start) * len(keys)), offer(start, end, keys, rows))
    found.search(tree)
    assert sum(scored) < 0.6 * 600 * 20


def test_search_of_little_or_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    two = spark.createDataFrame([(1, [2.0], "x"), (2, [3.0], "x")], SCHEMA)
    assert exact_search.top_k(none, none).count() == exact_search.top_k(two, none).count() == 0
    assert exact_search.top_k(none, two).count() == 0
    assert sorted(map(tuple, exact_search.top_k(two, two).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]


def test_whitening_equals_a_plain_decomposition(spark):
    rows = clusters(n=300, dimensions=6)
    frame = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)] + [(None, rows[0], "x"), (900, None, "x"), (901, [None], "x")], SCHEMA)
    got = whitening.whiten(frame.repartition(4), components=4).collect()
    fitted = np.array([*rows, rows[0]], int)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == n and all(r["n"] == n and r["identity_error"] < 1e-9 for r in got)
    for row in got:
        vector = np.array(rows[row["vec_id"] or 0], int)
        assert int(row["deviation"]) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(vector, sums))
        expected = (vector - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(row["whitened"]), np.abs(expected), atol=1e-9)
        assert np.allclose(row["explained"], values[::-1][:4] / values.sum())


def test_covariance_from_squares_is_exact_far_from_zero():
    x = np.array([[1, 5], [2, 5], [4, 6]], object) + 10 ** 15
    middle = np.array([10 ** 15 + 2, 10 ** 15 + 5], object)
    near = (x - middle).astype(np.int64)
    made = whitening.covariance(whitening._squares(near).astype(object), near.sum(axis=0).astype(object), 3)
    assert made[0, 1] == float(Fraction(5, 9)) and made[0, 0] == float(Fraction(14, 9))


def test_whitening_without_variance_or_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert whitening.whiten(none).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)).collect()
    assert [(r["whitened"], int(r["deviation"]), r["n"]) for r in same] == [([], 0, 3)] * 3
