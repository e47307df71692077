"""Sleep reports over canonical nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.functions import day_name, weekday

# Sleep-quality classes by efficiency percent, right-closed: (0,65] Poor,
# (65,75] Fair, (75,85] Good, (85,100] Excellent.
SLEEP_QUALITY_CLASSES = [("Poor", 0, 65), ("Fair", 65, 75), ("Good", 75, 85), ("Excellent", 85, 100)]


def sleep_summary(nights: DataFrame) -> DataFrame:
    """Per user: mean hours asleep and in bed, efficiency statistics and share of 7-9 hour nights."""
    h = F.col("total_minutes_asleep") / 60.0
    return nights.groupBy("id").agg(
        (F.avg("total_minutes_asleep") / 60.0).alias("avg_hours_asleep"),
        (F.avg("total_time_in_bed") / 60.0).alias("avg_hours_in_bed"),
        (100.0 * F.avg("sleep_efficiency")).alias("avg_efficiency_pct"),
        (100.0 * F.min("sleep_efficiency")).alias("min_efficiency_pct"),
        (100.0 * F.max("sleep_efficiency")).alias("max_efficiency_pct"),
        (100.0 * F.count_if((h >= 7) & (h <= 9)) / F.count(F.lit(1))).alias("pct_nights_7_9"),
        F.count(F.lit(1)).alias("nights"),
    )


def sleep_by_weekday(nights: DataFrame) -> DataFrame:
    """Per user and weekday (Monday first): mean hours asleep."""
    return (
        nights.where(F.col("total_minutes_asleep").isNotNull())
        .withColumn("weekday", weekday("date"))
        .groupBy("id", "weekday")
        .agg((F.avg("total_minutes_asleep") / 60.0).alias("avg_hours_asleep"))
        .select("id", "weekday", day_name("weekday").alias("day_name"), "avg_hours_asleep")
        .orderBy("id", "weekday")
    )


def sleep_quality_distribution(nights: DataFrame) -> DataFrame:
    """Per user and quality class: nights and share of classified nights; empty classes appear with 0."""
    e = F.col("sleep_efficiency_pct")
    counts = nights.groupBy("id").agg(
        *[F.count_if((e > lo) & (e <= hi)).alias(name) for name, lo, hi in SLEEP_QUALITY_CLASSES]
    )
    classified = sum((F.col(name) for name, _, _ in SLEEP_QUALITY_CLASSES), F.lit(0))
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("quality"), F.lit(i).alias("class_order"), F.col(name).alias("nights"))
        for i, (name, _, _) in enumerate(SLEEP_QUALITY_CLASSES, start=1)
    ]))
    return (
        counts.select("id", classified.alias("classified"), rows.alias("r"))
        .select("id", "r.quality", "r.class_order", "r.nights",
                F.when(F.col("classified") > 0, 100.0 * F.col("r.nights") / F.col("classified")).alias("share"))
    )


def sleep_trend(nights: DataFrame, n: int = 7) -> DataFrame:
    """Hours asleep and in bed with trailing n-row means of hours asleep and efficiency."""
    w = Window.partitionBy("id").orderBy("date").rowsBetween(-(n - 1), 0)
    return nights.select(
        "id", "date", "hours_asleep", "hours_in_bed",
        F.avg("hours_asleep").over(w).alias("rolling_hours_asleep"),
        F.avg("sleep_efficiency").over(w).alias("rolling_efficiency"),
    ).withColumn("rolling_efficiency_pct", 100.0 * F.col("rolling_efficiency"))


def bedtime_estimate(nights: DataFrame) -> DataFrame:
    """Bedtime as an hour of day: the night's midnight minus (in bed - asleep) minutes, +24 below 20."""
    gap = F.col("total_time_in_bed") - F.col("total_minutes_asleep")
    t = F.timestamp_add("MINUTE", -gap, F.col("date").cast("timestamp_ntz"))
    hour = F.hour(t) + F.minute(t) / 60.0
    return nights.select(
        "id", "date",
        F.when(gap.isNull(), F.lit(None)).when(hour < 20, hour + 24).otherwise(hour).alias("bedtime_hour"),
    )
