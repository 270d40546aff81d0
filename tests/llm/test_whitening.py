"""Whitened vectors against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from themelens.llm.whitening import whitened_components


def whitened(spark, vectors, **options):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "clash", 7) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, n int").repartition(3)
    return sorted(whitened_components(table, **options).collect())


def levels(vectors) -> np.ndarray:
    return np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(int) + 1_000_000


def check(rows, vectors, components):
    x = levels(vectors)
    n = len(x)
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    got = np.array([r.whitened for r in rows])
    assert got.shape == (n, components)
    want = centred @ basis[:, :components] / np.sqrt(values[:components])
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got, want * signs, atol=1e-6)
    assert np.allclose(rows[0].explained, values[:components] / values.sum(), rtol=1e-8)
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-8
    sums = [int(s) for s in x.sum(axis=0)]
    assert [r.deviation for r in rows] == [sum((n * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]


def test_components_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 12)) * np.linspace(0.5, 4, 12)
    check(whitened(spark, vectors), vectors, 12)
    check(whitened(spark, vectors, components=5), vectors, 5)


def test_nearly_dependent_columns(spark):
    """One direction varies a thousand times less than the others."""
    rng = np.random.default_rng(2)
    base = rng.integers(-20_000, 20_000, size=(500, 4))
    vectors = np.c_[base, base.sum(axis=1) + rng.integers(0, 2, 500)] / 64
    check(whitened(spark, vectors), vectors, 5)


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-50, 50, size=(60, 3))
    vectors = np.c_[base, base[:, 0], np.full(60, 9)] / 64
    rows = whitened(spark, vectors)
    assert {len(r.whitened) for r in rows} == {3}
    check(rows, vectors, 3)


@pytest.mark.parametrize("vectors", [[[1, 2]], [[1, 2]] * 4])
def test_equal_vectors_have_no_components(spark, vectors):
    assert [(r.n, r.deviation, r.whitened) for r in whitened(spark, vectors)] == [(len(vectors), 0, [])] * len(vectors)


def test_odd_vectors(spark):
    vectors = [[1, 2], None, [1, None], [float("nan"), 1], [float("inf"), 1], [3], [], [5, 1], [5, 1]]
    rows = whitened(spark, vectors)
    assert [r.vec_id for r in rows] == [0, 5, 6, 7, 8]
    check(rows, [[1, 2], [3, 0], [0, 0], [5, 1], [5, 1]], 2)
    assert whitened(spark, [None, [None]]) == []
    assert whitened(spark, [[3e38, 1], [1, 1]])[0].deviation is None
