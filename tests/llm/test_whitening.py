"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

from decimal import localcontext

import numpy as np
import pytest

from vaxspark.llm import whitening
from vaxspark.llm.whitening import OFFSET, SCALE, whiten

SCHEMA = "vec_id bigint, embedding array<double>"


def rows_of(vectors):
    return [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]


def test_components_match_an_eigendecomposition(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 12)) @ np.random.default_rng(2).normal(size=(12, 12))
    found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()
    assert len(found) == 300 * 8
    x = np.floor(SCALE * vectors) + OFFSET
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = np.zeros((300, 8))
    for r in found:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        assert r.deviation == int(((300 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened, expected * signs, atol=1e-8)


def test_equal_variances_and_missing_ones(spark):
    """Two directions vary equally, one not at all."""
    vectors = [(1, 0, 5), (-1, 0, 5), (0, 1, 5), (0, -1, 5)] * 2
    found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()
    assert sorted({(r.component, round(r.explained, 9)) for r in found}) == [(1, 0.5), (2, 0.5)]
    assert found[0].identity_error < 1e-12 and len(found) == 16


def test_unusable_vectors_are_left_out(spark):
    nan, endless = float("nan"), float("inf")
    good = [[1.0, 2.0], [3.0, 1.0], [0.0, 0.5], [3.0, 1.0]]
    bad = [None, [], [1.0, None], [nan, 1.0], [endless, 1.0], [1e300, 0.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + bad)], SCHEMA + ", whitened string")
    found = whiten(table).collect()
    assert {r.vec_id for r in found} == {0, 1, 2, 3} and {r.n for r in found} == {4}
    for nothing in (table.where("vec_id > 3 and vec_id < 10"), table.limit(0), table.where("vec_id = 1")):
        assert whiten(nothing).collect() == []


def test_polynomial_and_roots(spark):
    """(x - 2)**2 (x - 7) x, in a basis that hides it."""
    basis = np.array([[1, 2, 0, 1], [0, 1, 3, 0], [0, 0, 1, 1], [0, 0, 0, 1]])
    matrix = basis @ np.diag([2, 2, 7, 0]) @ np.round(np.linalg.inv(basis)).astype(int)
    p = whitening._primes(1)[0]
    expected = [0, -28 % p, 32, -11 % p, 1]
    assert whitening.characteristic_mod(matrix, p).tolist() == expected
    assert whitening.characteristic_polynomial(spark, matrix.astype(object)) == [0, -28, 32, -11, 1]
    with localcontext() as context:
        context.prec = whitening.DIGITS
        assert [float(r) for r in whitening.largest_roots([0, -28, 32, -11, 1], 8)] == [7, 2, 2, 0]


def test_products_stay_exact():
    for largest in (3, 2**20, 2**40):
        x = np.random.default_rng(3).integers(-largest, largest, size=(50, 3))
        exact = x.astype(object)
        assert (whitening._products(x) == exact.T @ exact).all()


def test_primes():
    found = whitening._primes(5)
    assert found[0] == 2**31 - 1 and all(p % d for p in found for d in range(2, 46341))
