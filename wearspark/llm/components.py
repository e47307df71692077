"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearspark.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Root of each linked node, the smallest node it can reach: columns ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``.  Every round hangs the neighbours
    of each node on the smallest of them, first the larger neighbours and then the
    smaller ones, until only stars are left; that takes a number of rounds that grows
    with the logarithm of the longest path.  Each round is checkpointed.
    """
    work_dir(links.sparkSession)

    def settle(found: DataFrame) -> tuple[DataFrame, tuple]:
        kept = found.where("u != v").distinct().checkpoint()
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    stars, state = settle(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while state[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("x")).select("x.*")
        before = state
        stars, state = settle(small)
        if state == before:
            break
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
