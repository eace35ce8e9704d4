"""Whitening against numpy's eigenvalues, and its exact steps against plain calculations."""

import math

import numpy as np
import pytest

from tabflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, x string, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "clash", 2) for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    made[:, 5] = 0.25  # a constant dimension
    return made.astype(np.float32).tolist()


def test_matches_eigenvectors(spark, vectors):
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], [3e38] * 6]
    got = whitening.whitened_components(table(spark, vectors + odd), 4).collect()
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whole = x.astype(int)
    deviation = ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 4 * len(x)
    for r in got:
        assert abs(abs(r.whitened) - abs(white[r.vec_id, r.component - 1])) < 1e-8
        assert int(r.deviation) == deviation[r.vec_id] and r.n == len(x) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)


def test_equal_variances_and_no_variance(spark):
    corners = [[a, b, c] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (2.0, 2.0)]
    got = whitening.whitened_components(table(spark, corners)).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 16
    assert all(r.identity_error < 1e-12 and r.explained == 0.5 for r in got)
    for few in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitening.whitened_components(table(spark, few)).collect() == []


def test_characteristic_polynomial_and_roots(spark):
    rng = np.random.default_rng(5)
    factor = rng.integers(-10**6, 10**6, (5, 5)).astype(object)
    matrix = factor.T @ factor
    got = whitening.characteristic_polynomial(spark, matrix)

    def det(m):
        return m[0][0] if len(m) == 1 else sum(
            (-1) ** j * m[0][j] * det([r[:j] + r[j + 1 :] for r in m[1:]]) for j in range(len(m)) if m[0][j])

    for t in (0, 1, -7, 10**9):
        assert sum(c * t**k for k, c in enumerate(got)) == det((np.diag([t] * 5).astype(object) - matrix).tolist())
    # (t - 3)**2 (t - 1) t
    roots, bits = whitening.largest_roots([0, -9, 15, -7, 1], 4)
    assert [r / 2**bits for r in roots] == [3, 3, 1]
