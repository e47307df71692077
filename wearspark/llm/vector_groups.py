"""Groups of near-equal vectors by an exact metric range join.

A few pivots divide the vectors of each label into cells: a vector's home is the
nearest pivot.  By the triangle inequality a partner within reach r of a vector can
live in another cell only if that pivot is at most 2r farther than the home pivot,
so the vector is also sent there.  Every cell then finds the partners of its home
vectors on its own, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from wearspark.llm.components import connected_components
from wearspark.llm.token_streams import written
from wearspark.llm.vectors import as_matrix, is_usable, one_per_id, spread_groups

#: Rows on either side of one comparison.
HOME_ROWS, MEMBER_ROWS = 2048, 4096


def _units(embeddings: pd.Series) -> np.ndarray:
    rows = as_matrix(embeddings)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes can reach over the links a-b."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_groups(vectors: DataFrame, cosine: float = 0.93, pivots: int = 8) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine`` and group what links connect.

    Returns vec_id, n_links (vectors linked directly), component_id (smallest vec_id
    that links lead to) and kept (whether that is the vector itself), one row for each
    vec_id.  Vectors that are null or zero or hold null or non-finite components, and
    those with a null label, link with nothing; so do vectors of different lengths.
    ``pivots`` vectors are chosen by the hash of their id; any choice gives the same result.
    """
    every = written(one_per_id(vectors))
    usable = every.where(F.col("label").isNotNull() & is_usable(F.col("embedding")))
    distinct = written(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    chosen = distinct.orderBy(F.xxhash64("node")).limit(pivots).select("embedding").toPandas()["embedding"]
    # one length for all pivots, as vectors of other lengths share a cell anyway
    centres = _units(chosen[chosen.map(len) == len(chosen[0])]) if len(chosen) else np.zeros((0, 0))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    @F.pandas_udf(ArrayType(IntegerType()))
    def cells(embeddings: pd.Series) -> pd.Series:
        """The home cell of each vector, then the other cells it is sent to."""
        fits = embeddings.map(len) == centres.shape[1]
        out = iter([])
        if fits.any():
            away = np.sqrt(np.maximum(0.0, 2 - 2 * _units(embeddings[fits]) @ centres.T))
            home = away.argmin(axis=1)
            near = away - away[np.arange(len(home)), home][:, None] <= 2 * reach
            out = ([h, *(c for c in np.flatnonzero(row).tolist() if c != h)] for h, row in zip(home.tolist(), near, strict=True))
        return pd.Series([next(out) if fit else [0] for fit in fits], dtype=object)

    placed = distinct.withColumn("length", F.size("embedding")).select("*", F.posexplode(cells("embedding")).alias("guest", "cell"))
    cell = ["label", "length", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count(F.when(F.col("guest") == 0, 1)) / HOME_ROWS).cast("int").alias("homes"),
                                      F.ceil(F.count("*") / MEMBER_ROWS).cast("int").alias("members")).where("homes > 0")
    spread = F.xxhash64("node", F.lit("block"))
    dealt = placed.join(sizes, cell).select("*", F.pmod(spread, "homes").cast("int").alias("a"), F.pmod(spread, "members").cast("int").alias("b"))
    row = [*cell, "node", "copies", "embedding"]
    homes = dealt.where("guest = 0").select(*row, "a", F.explode(F.sequence(F.lit(0), F.col("members") - 1)).alias("b"), F.lit(True).alias("home"))
    members = dealt.select(*row, F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("a"), "b", F.lit(False).alias("home"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own, others = group[group["home"]], group[~group["home"]]
        none = pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        if own.empty or others.empty:
            return none
        near = _units(own["embedding"]) @ _units(others["embedding"]).T >= cosine
        near &= own["node"].to_numpy()[:, None] != others["node"].to_numpy()
        x, y = np.nonzero(near)
        if not len(x):
            return none
        nodes, place = np.unique(np.concatenate([own["node"], others["node"]]), return_inverse=True)
        roots = local_roots(place[x], place[len(own) + y], len(nodes))
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        partners = near @ others["copies"].to_numpy()
        found = np.flatnonzero(partners)
        return pd.DataFrame({"a": np.concatenate([own["node"].to_numpy()[found], nodes[linked]]),
                             "b": np.concatenate([own["node"].to_numpy()[found], nodes[roots[linked]]]),
                             "n": np.concatenate([partners[found], np.zeros(len(linked), dtype=np.int64)])})

    rows = spread_groups(homes.union(members.select(homes.columns)), *cell, "a", "b")
    links = written(rows.groupBy(*cell, "a", "b").applyInPandas(compare, "a long, b long, n long"))
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = distinct.join(counts, "node", "left").join(roots, "node", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return every.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
