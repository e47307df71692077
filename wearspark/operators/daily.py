"""The daily fact table: heart-rate roll-up, the four-way merge and the health score.

All inputs are canonical tables with one row per key, so the left joins on
(id, date) never multiply a day.  The four sides are hash-partitioned on the
same key, letting the planner reuse one partitioning for the chained joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.functions import clip, heart_rate_zone, round_half_even
from wearspark.operators.canonical import ACTIVITY_MINUTE_COLUMNS

HEART_RATE_DAILY_COLUMNS = [
    "avg_heart_rate", "min_heart_rate", "max_heart_rate", "resting_heart_rate",
    "time_in_rest_zone", "time_in_fat_burn_zone", "time_in_cardio_zone", "time_in_peak_zone",
    "measurements",
]

MERGED_COLUMNS = [
    "id", "date", "steps", "total_distance", *ACTIVITY_MINUTE_COLUMNS, "calories",
    "total_minutes_asleep", "total_time_in_bed", "sleep_efficiency", "weight_kg", "bmi",
    *HEART_RATE_DAILY_COLUMNS,
]

SCORE_COLUMNS = ["steps_score", "activity_score", "sleep_score", "heart_rate_score", "health_score"]

SCORED_DAILY_COLUMNS = [c for c in MERGED_COLUMNS if not c.startswith("time_in_")] + SCORE_COLUMNS


def interpolated_quantile(lo, hi, position) -> F.Column:
    """Linear interpolation between the order statistics around ``position`` (NumPy's form).

    ``lo + (hi - lo) * t`` below t = 0.5 and ``hi - (hi - lo) * (1 - t)`` from
    it, so rounding ties come out exactly as in NumPy and pandas.
    """
    t = position - F.floor(position)
    d = hi - lo
    return F.when(t >= 0.5, hi - d * (1 - t)).otherwise(lo + d * t)


def value_histogram(samples: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., value, c, cum, n): count per distinct value with running and total counts per key.

    Distinct bpm values are bounded (a few hundred), so after the first
    map-side combined aggregation a key's rows are few however many samples
    it had; the window then sorts only those.
    """
    counts = samples.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys)
    return counts.select(
        "*",
        F.sum("c").over(w.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(w).alias("n"),
    )


def quantile_from_histogram(q: float) -> list:
    """Aggregates over ``value_histogram`` rows giving the exact interpolated q-quantile."""
    pos = F.lit(q) * (F.col("n") - 1)
    k = F.floor(pos)
    return [
        F.min(F.when(F.col("cum") > k, F.col("value"))).alias("_lo"),
        F.min(F.when(F.col("cum") > k + 1, F.col("value"))).alias("_hi"),
        F.first(pos).alias("_pos"),
    ]


def heart_rate_daily(samples: DataFrame) -> DataFrame:
    """Per (id, date): mean, min, max, resting rate (exact 5th percentile), counts in four zones, samples.

    Two-phase: samples are first counted per distinct bpm value, then every
    statistic (the percentile included) comes from those counts.
    """
    hist = value_histogram(samples.select("id", "date", "value"), ["id", "date"])
    z = heart_rate_zone(F.col("value"))
    per_day = hist.groupBy("id", "date").agg(
        (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("_avg"),
        F.min("value").alias("min_heart_rate"),
        F.max("value").alias("max_heart_rate"),
        *quantile_from_histogram(0.05),
        F.sum(F.when(z == "Rest", F.col("c")).otherwise(0)).alias("time_in_rest_zone"),
        F.sum(F.when(z == "Fat Burn", F.col("c")).otherwise(0)).alias("time_in_fat_burn_zone"),
        F.sum(F.when(z == "Cardio", F.col("c")).otherwise(0)).alias("time_in_cardio_zone"),
        F.sum(F.when(z == "Peak", F.col("c")).otherwise(0)).alias("time_in_peak_zone"),
        F.sum("c").alias("measurements"),
    )
    return per_day.select(
        "id", "date",
        round_half_even("_avg", 1).alias("avg_heart_rate"),
        "min_heart_rate", "max_heart_rate",
        round_half_even(interpolated_quantile(F.col("_lo"), F.coalesce("_hi", "_lo"), F.col("_pos")), 1).alias("resting_heart_rate"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ["time_in_rest_zone", "time_in_fat_burn_zone", "time_in_cardio_zone", "time_in_peak_zone", "measurements"]],
    )


def last_weigh_in_per_day(weigh_ins: DataFrame) -> DataFrame:
    """The day's latest weigh-in with a weight (ties to the greatest log id)."""
    return (
        weigh_ins.where(F.col("weight_kg").isNotNull())
        .groupBy("id", "date")
        .agg(F.max(F.struct("time", "log_id", "weight_kg", "bmi")).alias("w"))
        .select("id", "date", "w.weight_kg", "w.bmi")
    )


def merge_daily(activity: DataFrame, nights: DataFrame | None, weigh_ins: DataFrame | None,
                hr_daily: DataFrame | None) -> DataFrame:
    """Left-join canonical activity days to that night's sleep, the day's last weigh-in and heart rate.

    Each right side is optional; a missing side leaves its columns NULL.
    """
    base = activity.select("id", "date", "steps", "total_distance", *ACTIVITY_MINUTE_COLUMNS, "calories")
    if nights is not None:
        base = base.join(
            nights.select("id", "date", "total_minutes_asleep", "total_time_in_bed", "sleep_efficiency"),
            ["id", "date"], "left",
        )
    if weigh_ins is not None:
        base = base.join(last_weigh_in_per_day(weigh_ins), ["id", "date"], "left")
    if hr_daily is not None:
        base = base.join(hr_daily.select("id", "date", *HEART_RATE_DAILY_COLUMNS), ["id", "date"], "left")
    missing = {
        "total_minutes_asleep": "bigint", "total_time_in_bed": "bigint", "sleep_efficiency": "double",
        "weight_kg": "double", "bmi": "double", "avg_heart_rate": "double", "min_heart_rate": "bigint",
        "max_heart_rate": "bigint", "resting_heart_rate": "double", "time_in_rest_zone": "bigint",
        "time_in_fat_burn_zone": "bigint", "time_in_cardio_zone": "bigint", "time_in_peak_zone": "bigint",
        "measurements": "bigint",
    }
    for c, t in missing.items():
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast(t))
    return base.select(*MERGED_COLUMNS)


def score_columns() -> list:
    """The four component scores and the weighted total, from merged daily columns.

    A NULL input counts as 0; only the total is rounded (half to even, 1 decimal).
    """
    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    steps_score = clip(z("steps") / 10000.0 * 100.0)
    activity_score = clip((z("fairly_active_minutes") + 2 * z("very_active_minutes")) / 30.0 * 100.0)
    sleep_score = (
        0.7 * (F.least(F.greatest(z("total_minutes_asleep") - 360.0, F.lit(0.0)), F.lit(180.0)) / 180.0 * 100.0)
        + 0.3 * clip(z("sleep_efficiency") * 100.0)
    )
    r = F.coalesce(F.col("resting_heart_rate"), F.col("min_heart_rate").cast("double"), F.lit(0.0))
    heart_rate_score = F.when((r >= 40) & (r <= 100), 100.0 - (r - 40.0) / 60.0 * 100.0).otherwise(F.lit(40.0))
    total = round_half_even(
        0.30 * steps_score + 0.25 * activity_score + 0.25 * sleep_score + 0.20 * heart_rate_score, 1
    )
    return [
        steps_score.alias("steps_score"),
        activity_score.alias("activity_score"),
        sleep_score.alias("sleep_score"),
        heart_rate_score.alias("heart_rate_score"),
        total.alias("health_score"),
    ]


def health_score(merged: DataFrame) -> DataFrame:
    """Per merged user-day: component scores and the weighted 0-100 health score."""
    return merged.select("id", "date", *score_columns())


def scored_daily(merged: DataFrame) -> DataFrame:
    """The scored daily table: merged columns (without zone counts) plus the five scores."""
    return merged.select(*[c for c in MERGED_COLUMNS if not c.startswith("time_in_")], *score_columns())


def fill_missing(merged: DataFrame) -> DataFrame:
    """Opt-in zero fill of NULL numeric columns (other than id) of the merged table."""
    numeric = [f.name for f in merged.schema.fields
               if f.name != "id" and f.dataType.typeName() in ("long", "integer", "double")]
    return merged.fillna(0, subset=numeric)


def filter_user_range(days: DataFrame, ids=None, start_date=None, end_date=None) -> DataFrame:
    """Restrict to chosen users and an inclusive date range; each bound optional.

    The predicate is plain column comparisons, so it reaches the Parquet scan
    as pushed filters when the input is a stored table.
    """
    cond = F.lit(True)
    if ids is not None:
        cond = cond & F.col("id").isin(list(ids))
    if start_date is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(str(end_date))))
    return days.where(cond)


def user_date_bounds(activity: DataFrame, nights: DataFrame, weigh_ins: DataFrame) -> DataFrame:
    """First and last date per user over activity days, nights and weigh-ins."""
    dates = (
        activity.select("id", "date")
        .unionByName(nights.select("id", "date"))
        .unionByName(weigh_ins.select("id", "date"))
    )
    return dates.groupBy("id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def all_users(id_frames: list[DataFrame]) -> DataFrame:
    """Sorted distinct non-NULL ids over every given table."""
    ids = id_frames[0].select("id")
    for f in id_frames[1:]:
        ids = ids.unionByName(f.select("id"))
    return ids.where(F.col("id").isNotNull()).distinct().orderBy("id")
