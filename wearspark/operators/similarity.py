"""Similar users: top-k by Pearson correlation of standardised activity profiles.

Each user's seven z-scores are centred and scaled to unit length, so the Pearson
correlation of two users is the dot product of their vectors, and the most similar
users are the nearest points on a sphere of few dimensions.

The sphere is cut into boxes that hold about equally many profiles.  A profile is
first compared with those of its own box.  The k-th similarity found there bounds how
far away a better one can be, so only the boxes within that distance are searched as
well.  The answer is exact at any number of users, and a profile meets a handful of
boxes however many there are.

Users with the same profile are searched once, and only the smallest k + 1 ids of
each such group can be anyone's neighbours, so a profile shared by many costs no more
than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.operators.stats import STANDARD_FEATURES
from wearspark.session import checkpointed

#: Profiles that a box should hold.
BOX_PROFILES = 2_000
#: Profiles, about, from which the boxes are drawn; every profile is then put into one.
BOX_SAMPLE = 100_000
#: Fewest sampled profiles in a box.
LEAST_SAMPLED = 20
#: Similarities computed at a time in one task.
BLOCK = 2_000_000
#: Slack for rounding when a box is ruled out by its distance.
ROUNDING = 1e-9

FOUND = "query bigint, u array<double>, other_ids array<bigint>, similarities array<double>"


def unit_profiles(z: DataFrame) -> DataFrame:
    """(id, u): centred, unit-length profile of every user with seven non-NULL z values and some spread."""
    cols = [F.col(f"z_{m}") for m in STANDARD_FEATURES]
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull()
    mean = sum(cols, F.lit(0.0)) / len(cols)
    centred = [c - mean for c in cols]
    norm = F.sqrt(sum((c * c for c in centred), F.lit(0.0)))
    return (
        z.where(complete)
        .select("id", F.array(*centred).alias("c"), norm.alias("norm"))
        .where(F.col("norm") > 0)
        .select("id", F.transform("c", lambda x: x / F.col("norm")).alias("u"))
    )


def cut_boxes(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of boxes that fill the space and hold at most ``most`` different points each."""
    dim = len(STANDARD_FEATURES)
    todo = [(points.reshape(-1, dim), np.full(dim, -np.inf), np.full(dim, np.inf))]
    lows, highs = [], []
    while todo:
        inside, low, high = todo.pop()
        spread = np.ptp(inside, axis=0) if len(inside) > most else np.zeros(dim)
        axis = int(spread.argmax())
        if spread[axis] == 0:
            lows.append(low)
            highs.append(high)
            continue
        values = inside[:, axis]
        cut = np.median(values)
        left = values <= cut if cut < values.max() else values < cut
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = cut
        todo += [(inside[left], low, left_high), (inside[~left], right_low, high)]
    return np.array(lows), np.array(highs)


def squared_distances(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box, zero inside and on the edge."""
    total = np.zeros((len(points), len(lows)))
    for j in range(points.shape[1]):
        x = points[:, j, None]
        total += np.maximum(np.maximum(lows[:, j] - x, x - highs[:, j]), 0.0) ** 2
    return total


def _blocks(frames: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows with their vectors as a matrix, few enough at a time to be set against ``width`` others."""
    step = max(1, BLOCK // max(width, 1))
    for frame in frames:
        for start in range(0, len(frame), step):
            rows = frame.iloc[start : start + step]
            yield rows, np.stack(rows["u"].to_numpy())


def _home_box(lows: np.ndarray, highs: np.ndarray) -> Callable:
    """Adds to each profile the first box it lies in."""

    def put(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, points in _blocks(frames, len(lows)):
            yield rows.assign(box=squared_distances(points, lows, highs).argmin(axis=1))

    return put


def _other_boxes(lows: np.ndarray, highs: np.ndarray, k: int) -> Callable:
    """One row for each further box that can hold a profile as similar as the k-th found at home."""

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, points in _blocks(frames, len(lows)):
            least = np.array([min(s) if len(s) >= k else -1.0 for s in rows["similarities"]])
            away = squared_distances(points, lows, highs)
            home = away.argmin(axis=1)
            # unit vectors: squared distance = 2 - 2 x similarity
            near = away <= (2.0 - 2.0 * least + ROUNDING)[:, None]
            near[np.arange(len(rows)), home] = False
            row, box = np.nonzero(near)
            picked = rows.iloc[row]
            yield pd.DataFrame({"query": picked["query"].to_numpy(), "u": picked["u"].to_numpy(),
                                "least": least[row], "box": box})

    return spread


def _most_similar(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query the k most similar of the others, with all that tie with the k-th, none below ``least``."""
    parts = []
    if len(queries) and len(others):
        ids, against = others["id"].to_numpy(), np.stack(others["u"].to_numpy())
        for rows, points in _blocks(iter([queries]), len(ids)):
            similar = np.zeros((len(rows), len(ids)))
            for j in range(points.shape[1]):
                similar += points[:, j, None] * against[:, j]
            least = rows["least"].to_numpy()
            if len(ids) > k:
                least = np.maximum(least, np.partition(similar, -k, axis=1)[:, -k])
            row, other = np.nonzero(similar >= least[:, None])
            ends = np.searchsorted(row, np.arange(1, len(rows)))
            parts.append(pd.DataFrame({
                "query": rows["query"].to_numpy(), "u": rows["u"].to_numpy(),
                "other_ids": pd.Series(np.split(ids[other], ends), dtype=object),
                "similarities": pd.Series(np.split(similar[row, other], ends), dtype=object),
            }))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["query", "u", "other_ids", "similarities"])


def similar_users_topk(z: DataFrame, k: int = 10, box_profiles: int = BOX_PROFILES,
                       box_sample: int = BOX_SAMPLE) -> DataFrame:
    """The k most similar other users of every user, with their similarities, ranked 1..k.

    Ties go to the smaller id.  Users without a complete profile, or with seven equal
    values, have no similarity and take no part.  Where boxes are cut depends on a
    sample of about ``box_sample`` profiles; the answer does not.
    """
    wanted = k + 1  # a profile always finds its own user too
    profiles = checkpointed(unit_profiles(z))
    same = Window.partitionBy("u").orderBy("id")
    known = checkpointed(profiles.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= wanted))

    n = known.count()
    share = min(1.0, box_sample / max(n, 1))
    sample = known.select("u").sample(share, seed=42).toPandas()["u"]
    points = np.array([list(u) for u in sample], dtype=float)
    lows, highs = cut_boxes(points, max(LEAST_SAMPLED, int(box_profiles * share)))

    boxed = known.mapInPandas(_home_box(lows, highs), "id bigint, u array<double>, copy int, box bigint")

    def search_home(inside: pd.DataFrame) -> pd.DataFrame:
        queries = inside[inside["copy"] == 1].rename(columns={"id": "query"}).assign(least=-2.0)
        return _most_similar(queries, inside, wanted)

    def search_away(queries: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        return _most_similar(queries, inside, wanted)

    at_home = checkpointed(boxed.groupBy("box").applyInPandas(search_home, FOUND))
    visits = at_home.mapInPandas(_other_boxes(lows, highs, wanted),
                                 "query bigint, u array<double>, least double, box bigint")
    away = visits.groupBy("box").cogroup(boxed.groupBy("box")).applyInPandas(search_away, FOUND)

    best_first = F.array_sort(F.flatten(F.collect_list(F.arrays_zip(
        F.transform("similarities", lambda s: -s).alias("distance"), F.col("other_ids").alias("other_id")))))
    answers = at_home.unionByName(away).groupBy("query").agg(F.first("u").alias("u"), best_first.alias("found"))
    others = F.slice(F.filter("found", lambda x: x["other_id"] != F.col("id")), 1, k)
    return (
        profiles.join(answers.select("u", "found"), "u")
        .select("id", F.posexplode(others).alias("place", "other"))
        .select("id", F.col("other.other_id").alias("other_id"), (-F.col("other.distance")).alias("similarity"),
                (F.col("place") + 1).cast("int").alias("rank"))
    )
