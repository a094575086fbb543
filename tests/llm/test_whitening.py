"""Whitening against a dense eigendecomposition, on rows far from zero and on odd ones."""

from __future__ import annotations

import numpy as np
import pytest

from heatwatch.llm import whitening


def table(spark, vectors, parts=5):
    rows = [(i, None if v is None else list(v), "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(parts)


@pytest.mark.parametrize("count", [400, 9])
def test_whitened_vectors_equal_a_dense_solution(spark, count):
    rng = np.random.default_rng(count)
    x = np.floor(rng.normal(0, 40, (count, 12)) @ rng.normal(size=(12, 12))).astype(int) + 10**6
    x[3] = x[4]
    odd = [None, [], [1, 2], [None] * 12, [5] * 11 + [None]]
    rows, model, error = whitening.whiten(table(spark, [*x.tolist(), *odd]), 7)
    found = {r.vec_id: r for r in rows.collect()}
    assert sorted(found) == list(range(count)) and model.count == count and error < 1e-9
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / count)
    expected = (centred @ vectors / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :7]
    white = np.array([found[i].whitened for i in range(count)])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * signs, atol=1e-7)
    assert np.allclose(model.variances / model.total_variance, (values / values.sum())[::-1][:7], rtol=1e-9)
    off = x * count - x.sum(axis=0)
    assert [int(found[i].deviation) for i in range(count)] == (off * off).sum(axis=1).tolist()


def test_directions_without_variance_are_left_out(spark):
    for vectors, components in [([], 0), ([[3, 4]], 0), ([[3, 4]] * 6, 0), ([[3, 4], [5, 4], [5, 4]], 1)]:
        rows, model, error = whitening.whiten(table(spark, vectors))
        assert [len(r.whitened) for r in rows.collect()] == [components] * len(vectors)
        assert len(model.variances) == components and error < 1e-12


def test_singular_values_and_directions_of_hard_matrices():
    rng = np.random.default_rng(1)
    turned = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    wide = rng.normal(size=(50, 16))
    wide[:, 5], wide[:, 7] = wide[:, 4], 0
    matrices = [np.zeros((4, 4)), 3 * np.eye(9), np.diag([5.0] * 7 + [3] * 7 + [1e-6] * 6) @ turned, wide, np.diag(10.0 ** -np.arange(12)), np.ones((1, 1))]
    for a in matrices:
        r = np.linalg.qr(a, mode="r")
        diagonal, upper, v = whitening.bidiagonalise(r)
        squares = whitening.squared_singular_values(diagonal, upper)
        assert np.allclose(squares, np.linalg.svd(a, compute_uv=False) ** 2, atol=1e-12 * max(squares[0], 1))
        found = v @ whitening.directions(diagonal, upper, squares)
        assert np.allclose(found.T @ found, np.eye(len(r)), atol=1e-10)
        assert np.allclose(a.T @ a @ found, found * squares, atol=1e-12 * max(squares[0], 1))
