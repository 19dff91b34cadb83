"""Whitening against numpy's eigenvectors, and its exact parts against whole numbers."""

import math

import numpy as np
import pytest

from flowetl.llm import whitening

ROWS = "vec_id long, embedding array<float>, label int, n int, component string"


def expected(vectors):
    x = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    deviation = ((len(x) * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    return centred, values[::-1], directions[:, ::-1], deviation


def test_equals_eigenvectors(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    centred, values, directions, deviation = expected(list(vectors.values()))
    found = {(r.vec_id, r.component): r for r in whitening.whiten(rows).collect()}
    assert len(found) == 8 * len(vectors)
    for component in range(1, 9):
        ours = [found[v, component] for v in vectors]
        theirs = centred @ directions[:, component - 1] / math.sqrt(values[component - 1])
        mine = np.array([r.whitened for r in ours])
        assert np.allclose(mine * np.sign(mine @ theirs), theirs, atol=1e-6)
        assert [r.deviation for r in ours] == deviation.tolist() and {r.n for r in ours} == {len(vectors)}
        assert ours[0].explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-9) and ours[0].identity_error < 1e-9


def test_odd_vectors(spark):
    """Vectors made up for the test: two equal variances, a flat direction, and unusable ones."""
    good = [[1.0, 0.0, 2.0], [-1.0, 0.0, 2.0], [0.0, 1.0, 2.0], [0.0, -1.0, 2.0], [0.0, 1.0, 2.0], [0.0, -1.0, 2.0], [1.0, 0.0, 2.0], [-1.0, 0.0, 2.0]]
    bad = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [9.0]]
    rows = [(i, v, None, 1, "x") for i, v in enumerate(good)] + [(None, v, 2, 1, "x") for v in bad]
    found = whitening.whiten(spark.createDataFrame(rows, ROWS)).collect()
    assert len(found) == 2 * len(good) and {r.vec_id for r in found} == set(range(len(good)))
    assert all(r.explained == 0.5 and r.identity_error < 1e-12 for r in found)
    for i in range(len(good)):
        assert sum(r.whitened**2 for r in found if r.vec_id == i) == pytest.approx(2.0)
    assert whitening.whiten(spark.createDataFrame(rows[:1] * 3, ROWS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], ROWS)).count() == 0


def test_large_entries_are_summed_exactly():
    x = np.array([[1 << 61, -3], [-(1 << 60) + 7, 5], [12, -(1 << 45)]])
    assert (whitening._products(x) == x.astype(object).T @ x.astype(object)).all()


def test_polynomial_and_its_roots(spark):
    draw = np.random.default_rng(5).integers(-50, 50, (9, 6)).astype(object)
    for matrix in (draw.T @ draw, np.diag(np.array([4, 4, 9, 0, 1, 4], object)), draw[:3].T @ draw[:3]):
        found = whitening.characteristic_polynomial(spark, matrix)
        assert np.allclose(np.array(found[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6, atol=1e-3 * abs(max(found, key=abs)) * 1e-6)
        roots = np.linalg.eigvalsh(matrix.astype(float))[::-1]
        positive = roots[roots > 1e-6]
        assert np.allclose(whitening.largest_roots(found, 6), np.ceil(positive - 1e-6))
