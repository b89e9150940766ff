"""Whitened embeddings against numpy's own decomposition, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from pitreport.llm import whitening
from pitreport.llm.whitening import leading_axes, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)


def expected(vectors):
    """Whitened values by vector and component, up to sign, with exact deviations."""
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    deviations = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(0))) for row in x]
    return len(fit), deviations, (x - fit.mean(0)) @ axes / np.sqrt(values), values / np.cov(fit.T, bias=True).trace()


@pytest.mark.parametrize("size", [6, 40, 90])
def test_equals_a_full_decomposition(spark, size):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((700, size)) * np.linspace(3, 0.5, size) + rng.standard_normal(size)).tolist()
    vectors += vectors[:50]
    n, deviations, values, explained = expected(vectors)
    rows = whiten(table(spark, vectors)).collect()
    assert len(rows) == len(vectors) * min(16, size)
    found = np.zeros_like(values)
    for row in rows:
        found[row.vec_id, row.component - 1] = row.whitened
        assert (row.n, row.deviation) == (n, deviations[row.vec_id])
        assert row.explained == pytest.approx(explained[row.component - 1], rel=1e-9)
        assert row.identity_error < 1e-9
    found *= np.sign((found * values).sum(0))
    assert np.abs(found - values).max() < 1e-7


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0, 5.0], [2.0, 1.0, 5.0], [4.0, 4.0, 5.0], [1.0, 2.0, 5.0]]
    odd = [None, [], [1.0, None, 2.0], [nan, 1.0, 1.0], [1.0, inf, 1.0], [1.0, 2.0]]
    rows = whiten(table(spark, good + odd)).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2, 3}
    assert {r.component for r in rows} == {1, 2}  # the third direction has no variance
    assert {r.n for r in rows} == {3}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []


def test_large_entries_stay_exact(spark):
    vectors = [[1e6, 0.0], [-1e6, 1.0], [3e5, 7.0]]
    _, deviations, _, _ = expected(vectors)
    assert {(r.vec_id, r.deviation) for r in whiten(table(spark, vectors)).collect()} == set(enumerate(deviations))


def test_many_partial_sums_are_added_up(spark, monkeypatch):
    vectors = np.random.default_rng(3).standard_normal((60, 4)).tolist()
    plain = {(r.vec_id, r.component): r.whitened for r in whiten(table(spark, vectors)).collect()}
    monkeypatch.setattr(whitening, "FAN_IN", 1)
    for row in whiten(table(spark, vectors)).collect():
        assert abs(row.whitened) == pytest.approx(abs(plain[row.vec_id, row.component]), abs=1e-9)


def test_leading_axes_of_a_slowly_falling_spectrum():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    values = np.linspace(10, 9, 200)
    found, axes = leading_axes(lambda q: basis @ (values[:, None] * (basis.T @ q)), 200, 16)
    assert np.allclose(found, values[:16], rtol=1e-12)
    assert np.abs(np.abs(axes.T @ basis[:, :16]) - np.eye(16)).max() < 1e-8
