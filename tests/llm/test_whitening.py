"""Whitening against plain big-integer sums and NumPy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from wearspark.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("low, high", [(-100, 100), (0, 1), (5, 6), (-2**62, 2**62)])
def test_cross_products_are_exact(low, high):
    rows = np.random.default_rng(1).integers(low, high, (131, 5))
    exact = rows.astype(object)
    assert (cross_products(rows) == exact.T @ exact).all()


def test_equals_numpy_over_distinct_vectors(spark):
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((300, 8)) * [3, 2, 1.5, 1, .5, .5, .2, .1] + 7).astype(np.float32)
    rows[200:250] = rows[0]
    odd = [(900, None), (901, [None] * 8), (902, [float("inf")] * 8), (903, [1.0]), (904, [])]
    table = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(i, v, 0) for i, v in odd] + [(0, rows[0].tolist(), 0)], SCHEMA)
    found = whiten(table).collect()
    x = np.floor(rows.astype(float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * 301 and {r.vec_id for r in found} == set(range(300))
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    for r in found:
        assert r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        expected = (x[r.vec_id] - sums / n) @ directions[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-7)


def test_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)], SCHEMA)
    rows = whiten(same).collect()
    assert len(rows) == 6 and all((r.n, r.deviation, r.whitened, r.explained) == (1, 0, None, None) for r in rows)
    assert whiten(same.where("false")).count() == 0
    assert whiten(spark.createDataFrame([(1, None, 0)], SCHEMA)).columns == whiten(same).columns
