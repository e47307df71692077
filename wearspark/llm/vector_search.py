"""Approximate nearest vectors by inner product with a forest of hash prefixes.

Rows are dealt to blocks.  In a block every tree hashes each vector to a long bit
string by random planes and keeps the strings in a sorted array, where vectors with
a common prefix stand together.  A query descends all trees to its longest matches
and then gives up one bit at a time in all trees at once, until enough candidates
share its prefixes.  Candidates are ranked by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearspark.llm.token_streams import written
from wearspark.llm.vectors import as_matrix, is_usable, one_per_id, spread_groups

BITS = 20
#: Vectors of one forest, and queries that search it in one task.
BLOCK_ROWS, QUERY_ROWS = 16384, 2048


class HashForest:
    """Sorted arrays of hash strings over one block of vectors.

    An extra component makes all vectors equally long, so that the nearest direction
    is that of the largest inner product.
    """

    def __init__(self, rows: np.ndarray, trees: int, seed: int = 7):
        self.rows = rows
        self.scale = np.abs(rows).max() or 1.0
        scaled = rows / self.scale
        squares = (scaled ** 2).sum(axis=1)
        self.planes = np.random.default_rng(seed).standard_normal((rows.shape[1] + 1, trees * BITS)).astype(np.float32)
        keys = self._keys(np.column_stack([scaled, np.sqrt(np.maximum(0, squares.max() - squares))]))
        self.order = np.argsort(keys, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(keys, self.order.T, axis=0).T.copy()

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        bits = (rows.astype(np.float32) @ self.planes > 0).reshape(len(rows), -1, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query, the vectors that share its longest prefixes, at least ``least`` counted over all trees."""
        longest = np.abs(queries).max(axis=1, keepdims=True)
        keys = self._keys(np.column_stack([queries / longest, np.zeros(len(queries))]))
        low = np.zeros((len(queries), len(self.sorted)), dtype=np.int64)
        high = np.full_like(low, len(self.rows))
        waiting = np.arange(len(queries))
        for drop in range(BITS + 1):
            first = keys[waiting] >> drop << drop
            lo = np.column_stack([np.searchsorted(tree, first[:, i]) for i, tree in enumerate(self.sorted)])
            hi = np.column_stack([np.searchsorted(tree, first[:, i] + (1 << drop)) for i, tree in enumerate(self.sorted)])
            enough = (hi - lo).sum(axis=1) >= least
            low[waiting[enough]], high[waiting[enough]] = lo[enough], hi[enough]
            waiting = waiting[~enough]
            if not len(waiting):
                break
        out = []
        for los, his in zip(low.tolist(), high.tolist(), strict=True):
            found = np.zeros(len(self.rows), dtype=bool)
            for tree, lo, hi in zip(self.order, los, his, strict=True):
                found[tree[lo:hi]] = True
            out.append(np.flatnonzero(found))
        return out


def nearest_rows(forest: HashForest, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, count: int, share: float) -> pd.DataFrame:
    """The nearest candidates of each query in one block: query_id, vec_id and score."""
    out = []
    least = max(int(np.ceil(share * len(ids))), 100 * count)  # in small blocks the nearest are a larger part of all
    for query, query_id, found in zip(queries, query_ids, forest.candidates(queries, least), strict=True):
        found = found[ids[found] != query_id]
        if len(found) > count:
            rough = forest.rows[found] @ query
            limit = np.partition(rough, len(found) - count)[len(found) - count]
            found = found[rough >= limit - 1e-9 * (1 + abs(limit))]
        score = (forest.rows[found] * query).sum(axis=1)
        best = np.lexsort((ids[found], -score))[:count]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": score[best]}))
    return pd.concat(out)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, trees: int = 80, share: float = 0.8) -> DataFrame:
    """The ``count`` nearest vectors found for every row that ``is_query`` selects, among all other rows.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id.  ``share`` is how many matches a query
    collects over all trees, as a part of the block and 100 * ``count`` at least: more
    finds more true neighbours.
    Vectors that are null or zero or hold null or non-finite components take no part,
    and vectors are compared only with those of their own length.  Rows that repeat a
    vec_id count once.
    """
    usable = written(one_per_id(vectors.where("vec_id is not null")).where(is_usable(F.col("embedding"))).select(
        "vec_id", "embedding", F.size("embedding").alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    sizes = usable.groupBy("length").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
                                         F.ceil(F.count(F.when(F.col("asks"), 1)) / QUERY_ROWS).cast("int").alias("parts"))
    spread = F.xxhash64("vec_id")
    dealt = usable.join(sizes.where("parts > 0"), "length").select(
        "*", F.pmod(spread, "blocks").cast("int").alias("block"), F.pmod(F.xxhash64(spread), "parts").cast("int").alias("part"))
    rows = dealt.select("length", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "embedding", F.lit(False).alias("asks"))
    queries = dealt.where("asks").select(
        "length", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part", "vec_id", "embedding", F.lit(True).alias("asks"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        own, asked = group[~group["asks"]].sort_values("vec_id"), group[group["asks"]]
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        forest = HashForest(as_matrix(own["embedding"]), trees)
        return nearest_rows(forest, own["vec_id"].to_numpy(), as_matrix(asked["embedding"]), asked["vec_id"].to_numpy(), count, share)

    group = ["length", "block", "part"]
    found = spread_groups(rows.union(queries), *group).groupBy(*group).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
