"""Activity reports over canonical activity days and canonical hourly steps.

Per-user aggregates are single ``groupBy`` passes with map-side partial
aggregation.  Row-based trends use windows partitioned by user and ordered by
date; a user's daily series is bounded by the calendar (one row per day), so
even the largest account fits one task's sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.functions import day_name, round_half_even, safe_div, weekday

INTENSITY_TYPES = [
    ("Very Active", "very_active_minutes"),
    ("Fairly Active", "fairly_active_minutes"),
    ("Lightly Active", "lightly_active_minutes"),
    ("Sedentary", "sedentary_minutes"),
]

SEVEN_METRICS = [
    "steps", "total_distance", "very_active_minutes", "fairly_active_minutes",
    "lightly_active_minutes", "sedentary_minutes", "calories",
]

STEP_GOAL = 10000
MVPA_GOAL = 30


def _mvpa() -> F.Column:
    return F.col("very_active_minutes") + F.col("fairly_active_minutes")


def activity_summary(days: DataFrame, scores: DataFrame) -> DataFrame:
    """Per-user summary cards over canonical activity days, with the day scores joined on (id, date)."""
    d = days.join(scores.select("id", "date", "health_score"), ["id", "date"], "left")
    n = F.count(F.lit(1))
    return d.groupBy("id").agg(
        F.avg("steps").cast("bigint").alias("avg_steps"),
        F.max("steps").alias("max_steps"),
        F.sum("steps").alias("total_steps"),
        F.avg("calories").cast("bigint").alias("avg_calories"),
        F.max("calories").alias("max_calories"),
        F.sum("calories").alias("total_calories"),
        round_half_even(F.avg("total_distance"), 2).alias("avg_distance"),
        round_half_even(F.max("total_distance"), 2).alias("max_distance"),
        round_half_even(F.sum("total_distance"), 2).alias("total_distance"),
        F.avg(F.col("very_active_minutes") + F.col("fairly_active_minutes") + F.col("lightly_active_minutes"))
        .cast("bigint").alias("avg_active_minutes"),
        F.avg("very_active_minutes").cast("bigint").alias("avg_very_active_minutes"),
        F.avg("fairly_active_minutes").cast("bigint").alias("avg_fairly_active_minutes"),
        F.avg("lightly_active_minutes").cast("bigint").alias("avg_lightly_active_minutes"),
        round_half_even(100.0 * F.count_if(F.col("steps") >= STEP_GOAL) / n, 1).alias("pct_days_10k_steps"),
        round_half_even(100.0 * F.count_if(_mvpa() >= MVPA_GOAL) / n, 1).alias("pct_days_30_mvpa"),
        round_half_even(F.avg("health_score"), 1).alias("avg_health_score"),
        round_half_even(F.max("health_score"), 1).alias("max_health_score"),
        round_half_even(F.min("health_score"), 1).alias("min_health_score"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
    )


def activity_peaks(days: DataFrame) -> DataFrame:
    """Per-user mean and maximum of steps, MVPA minutes and calories."""
    d = days.withColumn("mvpa", _mvpa())
    return d.groupBy("id").agg(
        F.avg("steps").alias("avg_steps"), F.max("steps").alias("max_steps"),
        F.avg("mvpa").alias("avg_mvpa"), F.max("mvpa").alias("max_mvpa"),
        F.avg("calories").alias("avg_calories"), F.max("calories").alias("max_calories"),
    )


def activity_distribution(days: DataFrame) -> DataFrame:
    """Per user and intensity: mean minutes and share of the sum of the four means."""
    means = days.groupBy("id").agg(*[F.avg(c).alias(c) for _, c in INTENSITY_TYPES])
    total = sum((F.col(c) for _, c in INTENSITY_TYPES), F.lit(0.0))
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias("activity_type"), F.col(c).alias("avg_minutes"), F.lit(i).alias("o"))
        for i, (label, c) in enumerate(INTENSITY_TYPES)
    ]))
    return (
        means.select("id", total.alias("total"), rows.alias("r"))
        .select("id", "r.activity_type", "r.avg_minutes",
                F.when(F.col("total") != 0, F.col("r.avg_minutes") / F.col("total")).alias("share"))
    )


def intensity_breakdown(days: DataFrame) -> DataFrame:
    """Each activity day's four minute columns as one row per intensity."""
    return days.select(
        "id", "date",
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("activity_type"), F.col(c).alias("minutes")) for label, c in INTENSITY_TYPES
        ])).alias("r"),
    ).select("id", "date", "r.activity_type", "r.minutes")


def unpivot_metrics(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Long form (keys..., metric, value) with values as double."""
    return df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])).alias("m"),
    ).select(*keys, "m.metric", "m.value")


def weekly_patterns(days: DataFrame) -> DataFrame:
    """Per user, weekday and metric: mean, median, sample std, min and max of non-NULL values."""
    long = unpivot_metrics(days.withColumn("weekday", weekday("date")), ["id", "weekday"], SEVEN_METRICS)
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("id", "weekday", "metric")
        .agg(
            F.avg("value").alias("mean"), F.median("value").alias("median"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
        )
        .select("id", "weekday", day_name("weekday").alias("day_name"), "metric", "mean", "median", "std",
                "min", "max")
    )


def hourly_heatmap(hourly_steps: DataFrame) -> DataFrame:
    """Mean steps per user, weekday and hour of day as 24 columns; empty cells stay NULL."""
    grid = (
        hourly_steps.withColumn("weekday", weekday("date"))
        .groupBy("id", "weekday")
        .pivot("hour", list(range(24)))
        .agg(F.avg("step_total"))
    )
    return grid.select(
        "id", "weekday", day_name("weekday").alias("day_name"),
        *[F.col(str(h)).alias(f"h{h}") for h in range(24)],
    )


def hourly_profile(hourly_steps: DataFrame, threshold: float = 500) -> DataFrame:
    """Per user and hour of day: mean, sample std and count of steps; active when the mean exceeds threshold."""
    return (
        hourly_steps.where(F.col("step_total").isNotNull())
        .groupBy("id", "hour")
        .agg(F.avg("step_total").alias("mean_steps"), F.stddev_samp("step_total").alias("std_steps"),
             F.count("step_total").alias("hours_count"))
        .withColumn("is_active", F.col("mean_steps") > F.lit(threshold))
    )


def step_goal_attainment(days: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Per user: days reaching the step goal, total days and the percentage."""
    return days.groupBy("id").agg(
        F.count_if(F.col("steps") >= goal).alias("goal_days"),
        F.count(F.lit(1)).alias("total_days"),
    ).withColumn("pct", 100.0 * F.col("goal_days") / F.col("total_days"))


# Badge families: (family, Gold, Silver, Bronze); every threshold is met with >=.
BADGE_TIERS = [
    ("max_daily_steps", 20000, 15000, 10000),
    ("step_consistency", 80, 50, 30),
    ("max_daily_mvpa", 120, 60, 30),
    ("mean_daily_mvpa", 30, 21.4, 15),
    ("max_daily_calories", 3500, 3000, 2500),
    ("max_health_score", 90, 80, 70),
]


def achievement_badges(days: DataFrame, scores: DataFrame) -> DataFrame:
    """Highest tier reached per user and badge family; families below Bronze give no row."""
    d = days.join(scores.select("id", "date", "health_score"), ["id", "date"], "left").withColumn("mvpa", _mvpa())
    values = d.groupBy("id").agg(
        F.max("steps").cast("double").alias("max_daily_steps"),
        (100.0 * F.count_if(F.col("steps") >= STEP_GOAL) / F.count(F.lit(1))).alias("step_consistency"),
        F.max("mvpa").cast("double").alias("max_daily_mvpa"),
        F.avg("mvpa").alias("mean_daily_mvpa"),
        F.max("calories").cast("double").alias("max_daily_calories"),
        F.max("health_score").alias("max_health_score"),
    )
    rows = []
    for family, gold, silver, bronze in BADGE_TIERS:
        v = F.col(family)
        tier = (
            F.when(v >= gold, F.lit("Gold")).when(v >= silver, F.lit("Silver")).when(v >= bronze, F.lit("Bronze"))
        )
        rows.append(F.struct(F.lit(family).alias("family"), tier.alias("tier"), v.alias("value")))
    return (
        values.select("id", F.explode(F.array(*rows)).alias("b"))
        .where(F.col("b.tier").isNotNull())
        .select("id", "b.family", "b.tier", "b.value")
    )


def _by_date(partition: str = "id") -> Window:
    return Window.partitionBy(partition).orderBy("date")


def steps_trend(days: DataFrame, n: int = 7) -> DataFrame:
    """Steps with their trailing mean over this and the previous n - 1 rows of the user."""
    w = _by_date().rowsBetween(-(n - 1), 0)
    return days.select("id", "date", "steps", F.avg("steps").over(w).alias("rolling_steps"))


def active_percentage_trend(days: DataFrame, n: int = 7) -> DataFrame:
    """Daily share of non-sedentary minutes (percent) and its trailing n-row mean."""
    active = F.col("lightly_active_minutes") + F.col("fairly_active_minutes") + F.col("very_active_minutes")
    pct = 100.0 * safe_div(active, active + F.col("sedentary_minutes"))
    w = _by_date().rowsBetween(-(n - 1), 0)
    return (
        days.select("id", "date", pct.alias("active_pct"))
        .withColumn("rolling_active_pct", F.avg("active_pct").over(w))
    )


def step_streaks(days: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Longest, latest and ongoing runs of adjacent rows reaching the step goal, per user.

    Gaps and islands: a run id is the number of failing rows seen so far, so
    the rows of one run share it.  Only per-run counts reach the final
    aggregate, never the rows themselves.
    """
    w = _by_date()
    met = F.coalesce(F.col("steps") >= goal, F.lit(False))
    marked = days.select(
        "id", "date", met.alias("met"),
        F.row_number().over(w).alias("pos"),
        F.sum(F.when(met, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_id"),
    )
    last_pos = marked.groupBy("id").agg(F.max("pos").alias("last_pos"))
    runs = (
        marked.where("met")
        .groupBy("id", "run_id")
        .agg(F.count(F.lit(1)).alias("len"), F.max("pos").alias("end_pos"))
    )
    per_user = runs.groupBy("id").agg(
        F.max("len").alias("longest_streak"),
        F.max_by("len", "end_pos").alias("latest_streak"),
        F.max(F.struct("end_pos", "len")).alias("last_run"),
    )
    return (
        last_pos.join(per_user, "id", "left")
        .select(
            "id",
            F.coalesce("longest_streak", F.lit(0)).cast("bigint").alias("longest_streak"),
            F.coalesce("latest_streak", F.lit(0)).cast("bigint").alias("latest_streak"),
            F.when(F.col("last_run.end_pos") == F.col("last_pos"), F.col("last_run.len"))
            .otherwise(F.lit(0)).cast("bigint").alias("ongoing_streak"),
        )
    )


def active_periods(profile: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active hours per user, labelled ``HH:00 - HH:59``."""
    active = profile.where("is_active").select("id", "hour")
    w = Window.partitionBy("id").orderBy("hour")
    grouped = active.withColumn("g", F.col("hour") - F.row_number().over(w))
    periods = grouped.groupBy("id", "g").agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"))
    return periods.select(
        "id", F.col("start_hour").cast("int").alias("start_hour"), F.col("end_hour").cast("int").alias("end_hour"),
        F.format_string("%02d:00 - %02d:59", F.col("start_hour"), F.col("end_hour")).alias("label"),
    )


def merge_hourly(hourly_steps: DataFrame, hourly_calories: DataFrame, hourly_intensities: DataFrame,
                 samples: DataFrame) -> DataFrame:
    """Steps, calories, intensity and heart rate of every hour that any of the three hourly tables has.

    The canonical hourly tables go through one aggregate instead of two full joins, so
    each row is shuffled once.  Heart rate is averaged per hour before it is joined.
    """
    values = {"step_total": "bigint", "calories": "bigint", "total_intensity": "bigint", "average_intensity": "double"}
    rows = [
        table.select("id", "activity_hour", *[(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c)
                                              for c, kind in values.items()])
        for table in (hourly_steps, hourly_calories, hourly_intensities)
    ]
    hours = rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("id", "activity_hour").agg(
        *[F.max(c).alias(c) for c in values]).withColumn("hour", F.date_trunc("hour", "activity_hour").cast("timestamp_ntz"))
    heart = samples.groupBy("id", F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour")).agg(
        F.avg("value").alias("avg_heart_rate"), F.count("*").alias("samples"))
    return hours.join(heart, ["id", "hour"], "left").select(
        "id", "activity_hour", F.col("step_total").alias("steps"), "calories", "total_intensity", "average_intensity",
        "avg_heart_rate", F.coalesce("samples", F.lit(0)).alias("samples"))
