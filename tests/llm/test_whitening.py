"""Whitening against floating-point eigenvectors and exact sums, on made-up vectors."""

import math
from fractions import Fraction

import numpy as np
import pytest

from dropzone.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, component string, n int"


def table(spark, vectors, ids=None):
    return spark.createDataFrame([(i, v, "x", "c", 1) for i, v in zip(ids or range(len(vectors)), vectors)], SCHEMA)


def expected(vectors):
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vecs = np.linalg.eigh(covariance)
    return x, fit, values[::-1], vecs[:, ::-1]


def test_matches_floating_point_eigenvectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) @ np.diag(np.arange(1, 13)) / 20).tolist()
    vectors += vectors[:40] + vectors[:1] * 30
    odd = [None, [1.0, None] + [0.0] * 10, [math.nan] * 12, [math.inf] + [0.0] * 11]
    rows = whitening.whiten(table(spark, odd + vectors).repartition(3)).collect()
    x, fit, values, vecs = expected(vectors)
    assert len(rows) == 4 * len(vectors)
    n, sums = len(fit), fit.sum(0)
    result = np.zeros((len(vectors), 4))
    for r in rows:
        i = r.vec_id - len(odd)
        result[i, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9
    plain = (x - sums / n) @ vecs[:, :4] / np.sqrt(values[:4])
    signs = np.sign((plain * result).sum(0))
    assert np.abs(plain * signs - result).max() < 1e-8
    _, first = np.unique(x, axis=0, return_index=True)
    assert np.abs(np.cov(result[first].T, bias=True) - np.eye(4)).max() < 1e-9


def test_equal_eigenvalues_give_components_at_right_angles(spark):
    corners = [[s / 2 if i == j else 0.0 for j in range(5)] for i in range(5) for s in (1, -1)]
    rows = whitening.whiten(table(spark, corners)).collect()
    result = np.zeros((10, 4))
    for r in rows:
        result[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(0.2)
    assert np.abs(np.cov(result.T, bias=True) - np.eye(4)).max() < 1e-12


def test_odd_tables(spark):
    assert whitening.whiten(table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    assert whitening.whiten(table(spark, [None, [], [1.0, 2.0]][:1])).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    flat = whitening.whiten(table(spark, [[0.5, 1.0], [0.25], [], [0.5, 1.0]], [1, 2, None, None])).collect()
    assert {r.component for r in flat} == {1, 2} and len(flat) == 8
    line = whitening.whiten(table(spark, [[0.5, 1.0], [1.0, 2.0], [-3.0, -6.0], [2.0**40, 2.0**41]])).collect()
    assert {r.component for r in line} == {1} and all(r.explained == 1 for r in line)


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 7):
        rows = rng.integers(-2**35, 2**35, (size + 3, size))
        rows[:, -1] = rows[:, 0]
        scatter = whitening.exact_products(rows)
        assert (scatter == rows.astype(object).T @ rows.astype(object)).all()
        found = whitening.characteristic_polynomial(spark, scatter)
        # Traces of powers give the coefficients in another way (Newton's identities).
        power, traces, coefficients = np.eye(size, dtype=int).astype(object), [], [Fraction(1)]
        for k in range(1, size + 1):
            power = power @ scatter
            traces.append(int(np.trace(power)))
            coefficients.append(-sum(coefficients[k - i] * traces[i - 1] for i in range(1, k + 1)) / k)
        assert found == [int(c) for c in reversed(coefficients)]
    assert [whitening.roots_above([-24, 44, -24, 4], bound) for bound in (0, 1, 2, 3)] == [3, 2, 1, 0]
    assert whitening.largest_roots([0, 4, -4, 1], 4, 3) == [(2 << whitening.ROOT_BITS) - 1] * 2
