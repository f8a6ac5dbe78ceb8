"""Whitened components equal those of a dense eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cabwise.llm.whitening import leading_eigenpairs, positive_eigenvalues, whiten

VECTORS = "vec_id long, embedding array<float>, label int, component string, n string"


def vectors(spark, embeddings):
    return spark.createDataFrame([(i, e, 1, "mine", "mine") for i, e in enumerate(embeddings)], VECTORS)


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_counts_and_eigenpairs(size):
    draw = np.random.default_rng(size)
    a = draw.standard_normal((size, size))
    for symmetric in (a + a.T, a @ a.T, np.zeros((size, size)), np.eye(size), np.ones((size, size)), -np.eye(size), np.diag([3.0] * (size // 2) + [1.0] * (size - size // 2))):
        known = np.linalg.eigvalsh(symmetric)[::-1]
        for shift in (0.3, -0.7, 1.9):
            assert positive_eigenvalues(symmetric - shift * np.eye(size)) == (known > shift).sum()
        values, found = leading_eigenpairs(symmetric, 4)
        scale = max(abs(known).max(), 1)
        assert np.allclose(values, known[:4], atol=1e-12 * scale)
        assert np.allclose(found @ found.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(symmetric @ found.T, found.T * values, atol=1e-11 * scale)


def test_matches_a_dense_decomposition(spark):
    draw = np.random.default_rng(1)
    data = (draw.standard_normal((300, 12)) * np.linspace(1, 0.2, 12) + draw.standard_normal(12)).astype("f4")
    odd = [None, [None] * 12, [math.nan] * 12, [0.5] * 11 + [math.inf]]
    rows = whiten(vectors(spark, [*map(list, data.tolist()), *data[:50].tolist(), *odd])).collect()
    assert len(rows) == 4 * 350 and {r.vec_id for r in rows} == set(range(350))
    x = np.floor(data.astype(float) * 256).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for r in rows:
        own = x[r.vec_id % 300]
        assert (r.n, r.deviation) == (n, int(((n * own - sums) ** 2).sum()))
        value, direction = values[-r.component], directions[:, -r.component]
        assert abs(abs(r.whitened) - abs((own - sums / n) @ direction) / value**0.5) < 1e-9
        assert abs(r.explained - value / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_odd_tables(spark):
    assert whiten(vectors(spark, [])).collect() == [] and whiten(vectors(spark, [None, []])).collect() == []
    same = whiten(vectors(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, None, 0.0, None)] * 6
    flat = whiten(vectors(spark, [[0.0], [1.0, 0.0], [2.0, 0.0], [3e38, 0.0]])).orderBy("component", "vec_id").collect()
    assert len(flat) == 8 and [r.whitened for r in flat[4:]] == [None] * 4 and flat[3].deviation is None
