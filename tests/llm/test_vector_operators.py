"""Vector operators against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wearspark.llm.vector_groups import vector_groups
from wearspark.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def sample(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base + 0.12 * rng.standard_normal(base.shape) for _ in range(10)] + [base[:1]] * 5).astype(np.float32)
    labels = rng.integers(0, 2, len(rows))
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (9005, rows[0].tolist(), None), (9006, [1.0], 1)]
    return rows.astype(float), labels, spark.createDataFrame([(i, r.tolist(), int(y)) for i, (r, y) in enumerate(zip(rows, labels, strict=True))] + odd, SCHEMA)


def test_groups_equal_brute_force(spark):
    rows, labels, table = sample(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        root = np.array([root[linked[i]].min() for i in range(len(rows))])
    found = {r.vec_id: r for r in vector_groups(table).collect()}
    assert len(found) == len(rows) + 6
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == root.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(9001, 9007))


def test_search_finds_nearly_all_nearest(spark):
    rows, _, table = sample(spark)
    found = nearest_vectors(table.where("vec_id < 9005"), F.col("vec_id") % 20 == 0, count=5).collect()
    hits = []
    for q in range(0, len(rows), 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        scores = rows @ rows[q]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        scores[q] = -np.inf
        hits.append(len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(rows)), -scores))[:5].tolist())) / 5)
    assert np.mean(hits) >= 0.9


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_groups(empty).count() == 0 and nearest_vectors(empty, F.lit(True)).count() == 0
