"""Whitening against a direct eigendecomposition."""

import numpy as np
import pytest

from lendscope.llm.whitening import bidiagonalise, fit_whitening, whiten


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)],
                                 "id long, vector array<double>")


def test_equals_the_eigendecomposition_far_from_zero(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.standard_normal((400, 12)) * np.linspace(300, 30, 12)) + 100000
    model = fit_whitening(table(spark, x), "vector", 5)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :5].T).sum(axis=1)), 1, atol=1e-13)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-10 and (model.sums == x.sum(axis=0)).all()
    white = np.array([r["whitened"] for r in whiten(table(spark, x), "vector", model).orderBy("id").collect()])
    expected = (x - x.mean(axis=0)) @ model.components.T / np.sqrt(model.variances)
    assert np.allclose(white, expected, atol=1e-10)


@pytest.mark.parametrize("deviations", [[5, 5, 5, 1, 1, 0], [7, 0, 0, 0, 0, 0], [3, 3, 3, 3, 3, 3], [1e3, 10, 1, 1, 1e-1, 1e-2]])
def test_finds_repeated_and_missing_components(deviations):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((6, 6)))[0]
    x = np.linalg.qr(rng.standard_normal((50, 6)))[0] * deviations @ turn
    components, found = bidiagonalise(lambda w: x.T @ (x @ w), 6, 4, float((x ** 2).sum()))
    assert np.allclose(found, deviations[:4], atol=1e-7 * deviations[0])
    assert np.allclose(components @ components.T, np.eye(4), atol=1e-12)


def test_odd_vectors_are_left_out(spark):
    # Made-up rows: missing, empty, too short, with a missing entry, not a number, infinite, and the same vector twice.
    odd = [None, [], [1], [1, None], [float("nan"), 1], [float("inf"), 1], [1, 2], [1, 2], [3, 5]]
    model = fit_whitening(table(spark, odd), "vector")
    assert model.count == 3 and len(model.variances) == 1
    white = [r["whitened"] for r in whiten(table(spark, odd), "vector", model).orderBy("id").collect()]
    assert white[:6] == [None] * 6 and white[6] == white[7] and abs(white[6][0] + white[8][0] / 2) < 1e-12


def test_tables_without_variance(spark):
    assert fit_whitening(table(spark, [None]), "vector") is None
    assert whiten(table(spark, [None]), "vector", None).first()["whitened"] is None
    equal = table(spark, [[1, 2], [1, 2]])
    assert [r["whitened"] for r in whiten(equal, "vector", fit_whitening(equal, "vector")).collect()] == [[], []]
