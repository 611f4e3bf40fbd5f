"""Whitening against numpy's eigenvectors and exact integer arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from roomtally.llm import whitening

RANDOM = np.random.default_rng(5)


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_leading_eigenpairs_equal_a_full_decomposition(size):
    rows = RANDOM.standard_normal((100, size)) * RANDOM.uniform(0.1, 10, size)
    matrix = np.cov(rows.T, bias=True).reshape(size, size)
    values, vectors = whitening.leading_eigenpairs(matrix, 5)
    wanted, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, wanted[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(vectors * axes.T[::-1][:5], axis=1)), 1, rtol=1e-12)
    for shift in (*wanted - 1e-6, *wanted + 1e-6, 0.0):
        assert whitening.count_below(matrix, shift) == (wanted < shift).sum()


def test_equal_and_missing_eigenvalues():
    values, vectors = whitening.leading_eigenpairs(np.diag([2.0, 5, 5, 5, 0, 0]), 6)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(vectors @ vectors.T, np.eye(4))
    assert not len(whitening.leading_eigenpairs(np.zeros((3, 3)), 3)[0])
    assert whitening.count_below(np.array([[0.0, 1], [1, 0]]), 0) == 1


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1.0, 2) for i, v in rows], "vec_id bigint, vector array<bigint>, whitened double, n int")


@pytest.mark.parametrize("size", [1, 1 << 40])
def test_whitened_values_and_deviations(spark, size):
    x = RANDOM.integers(-900, 900, (60, 5)) * size + 100_000
    rows = [(i if i else None, v) for i, v in enumerate(x.tolist())] + [(7, None), (7, [1, None, 3, 4, 5]), (7, [1, 2]), (7, [])]
    found = whitening.whiten(frame(spark, rows).repartition(3), "vec_id", "vector", 3).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 180 and set(found.n) == {60} and found.identity_error.max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    wanted = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = found.whitened.to_numpy().reshape(60, 3)
    assert np.allclose(np.abs(got), np.abs(np.roll(wanted, -1, axis=0)), atol=1e-9)
    assert np.allclose(found.explained[found.component == 1], values[-1] / values.sum())
    exact = x.astype(object)
    deviations = ((60 * exact - exact.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found.deviation[found.component == 2]] == np.roll(deviations, -1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 5]), (2, [5, 5])], [(1, [])]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    assert whitening.whiten(frame(spark, rows), "vec_id", "vector").count() == 0


def test_is_finite(spark):
    vectors = [None, [], [1.0, None], [float("nan")], [float("-inf")], [1.0, -2.0]]
    rows = spark.createDataFrame([(v,) for v in vectors], "v array<float>").select(whitening.is_finite("v")).collect()
    assert [row[0] for row in rows] == [False, True, False, False, False, True]
