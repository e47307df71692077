"""Embedding tables with one usable vector for each id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_id(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding, one row an id: rows that repeat an id count once, with their smallest values."""
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    return vectors.groupBy("vec_id").agg(F.min(F.struct(label.alias("label"), "embedding")).alias("x")).select("vec_id", "x.*")


def is_usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, one of them not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def as_matrix(embeddings: pd.Series) -> np.ndarray:
    """Vectors of one length as rows in double precision."""
    return np.stack(embeddings.to_list()).astype(np.float64)


def spread_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal groups of rows to as many tasks as the session shuffles to.

    Groups of vectors are small in bytes but long to compare, so adaptive execution,
    which merges partitions by their bytes, would put all of them in one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
