"""Canonical tables: raw exports parsed, typed and reduced to one row per key.

Exports overlap (a week sits in two archives, a re-upload repeats rows, some
lines repeat exactly), so every table is reduced to one deterministic row per
key before anything joins it.  The reduction is a ``max`` over a struct whose
leading fields are the tie-break order; that aggregate combines map-side, so a
hot user is reduced on every executor before the shuffle instead of in one task.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.functions.core import with_parsed_time
from wearspark.functions import (
    day_name,
    heart_rate_zone,
    heart_rate_zone_order,
    latest_struct,
    month_name,
    round_half_even,
    safe_div,
    weekday,
)

ACTIVITY_MINUTE_COLUMNS = [
    "very_active_minutes",
    "fairly_active_minutes",
    "lightly_active_minutes",
    "sedentary_minutes",
]

# Whether a group's parsed time is valid, decided inside the de-duplicating
# aggregate.  A plain filter on the parsed column would be pushed down to the
# scan and parse every row twice (once in the filter, once in the projection);
# a filter on this aggregate output stays above the aggregate.
def parsed_flag(column: str) -> F.Column:
    return F.max(F.col(column).isNotNull()).alias("_parsed")

ACTIVITY_COLUMNS = [
    "id", "date", "steps", "total_distance", *ACTIVITY_MINUTE_COLUMNS, "calories",
    "active_ratio", "intensity_ratio", "export_name",
]


def normalize_timestamps(raw_columns: list[DataFrame]) -> DataFrame:
    """One row per distinct non-NULL raw time string with its parsed ``timestamp_ntz``.

    ``raw_columns`` are single-column DataFrames named ``raw``.
    """
    raws = reduce(lambda a, b: a.unionByName(b), raw_columns)
    return with_parsed_time(raws.where(F.col("raw").isNotNull()).distinct(), "raw", "parsed")


def resolve_columns(daily_activity: DataFrame) -> DataFrame:
    """Map both step-count headers onto ``steps`` and parse the activity date; every row kept."""
    return with_parsed_time(daily_activity, "activity_date", "_t").select(
        "id",
        F.to_date("_t").alias("date"),
        F.coalesce("total_steps", "steps").alias("steps"),
        "total_distance",
        *ACTIVITY_MINUTE_COLUMNS,
        "calories",
        "export_name",
    )


def calendar_features(dates: DataFrame) -> DataFrame:
    """Day name, month name, calendar year, weekday (0 = Monday) and ISO week of each distinct date."""
    d = dates.select("date").where(F.col("date").isNotNull()).distinct()
    return d.select(
        "date",
        day_name(weekday("date")).alias("day_name"),
        month_name("date").alias("month_name"),
        F.year("date").alias("year"),
        weekday("date").alias("weekday"),
        F.weekofyear("date").alias("iso_week"),
    )


def newest_days(rows: DataFrame) -> DataFrame:
    """One resolved activity row per (id, date); its results and further rows can be reduced together again.

    The newest archive wins; remaining ties go to the greatest steps, then
    calories, distance and the minute columns, NULL lowest.
    """
    order = [
        "export_name", "steps", "calories", "total_distance",
        "very_active_minutes", "fairly_active_minutes", "lightly_active_minutes", "sedentary_minutes",
    ]
    return rows.groupBy("id", "date").agg(latest_struct(order, []).alias("w")).select("id", "date", "w.*")


def activity_features(daily_activity: DataFrame) -> DataFrame:
    """Canonical activity days: one row per (id, date) with active and intensity ratios."""
    return activity_ratios(newest_days(resolve_columns(daily_activity).where(F.col("date").isNotNull())))


def activity_ratios(days: DataFrame) -> DataFrame:
    """Activity days with the share of active minutes and their intensity."""
    active = F.col("lightly_active_minutes") + F.col("fairly_active_minutes") + F.col("very_active_minutes")
    return days.select(
        "id", "date", "steps", "total_distance", *ACTIVITY_MINUTE_COLUMNS, "calories",
        round_half_even(safe_div(active, active + F.col("sedentary_minutes")), 4).alias("active_ratio"),
        round_half_even(
            safe_div(F.col("fairly_active_minutes") + 2 * F.col("very_active_minutes"), active), 4
        ).alias("intensity_ratio"),
        "export_name",
    )


def parsed_nights(sleep_log: DataFrame) -> DataFrame:
    """Sleep rows with a readable night."""
    return with_parsed_time(sleep_log, "sleep_day", "_t").select(
        "id",
        F.to_date("_t").alias("date"),
        "total_sleep_records", "total_minutes_asleep", "total_time_in_bed", "export_name",
    ).where(F.col("date").isNotNull())


def newest_nights(rows: DataFrame) -> DataFrame:
    """One parsed sleep row per (id, date): newest archive first, then greatest values."""
    order = ["export_name", "total_minutes_asleep", "total_time_in_bed", "total_sleep_records"]
    return rows.groupBy("id", "date").agg(latest_struct(order, []).alias("w")).select("id", "date", "w.*")


def sleep_features(sleep_log: DataFrame) -> DataFrame:
    """Canonical nights: one row per (id, date) with efficiency, its percentage and hours."""
    return sleep_efficiency(newest_nights(parsed_nights(sleep_log)))


def sleep_efficiency(nights: DataFrame) -> DataFrame:
    """Nights with the share of time in bed that was slept, and with hours."""
    eff = round_half_even(safe_div(F.col("total_minutes_asleep"), F.col("total_time_in_bed")), 4)
    return nights.select(
        "id", "date", "total_sleep_records", "total_minutes_asleep", "total_time_in_bed",
        eff.alias("sleep_efficiency"),
        round_half_even(eff * 100, 2).alias("sleep_efficiency_pct"),
        (F.col("total_minutes_asleep") / 60.0).alias("hours_asleep"),
        (F.col("total_time_in_bed") / 60.0).alias("hours_in_bed"),
    )


def heart_rate_zones(heart_rate_seconds: DataFrame) -> DataFrame:
    """Canonical samples: parsed, one row per distinct (id, time, value), with date, hour, minute and zone.

    The overlap week exported in two time styles collapses to one sample;
    different values at the same second (a shared account) are all kept.  Samples are
    dealt by user-day, so whatever is computed for each user-day next needs no further shuffle,
    and repeats are found by sorting, which takes less memory than a table of all samples.
    """
    # a date that is never NULL gives later joins no reason to filter the raw times, which would parse each one twice
    date = F.coalesce(F.to_date("_t"), F.lit(_dt.date(1970, 1, 1)))
    parsed = with_parsed_time(heart_rate_seconds, "time", "_t").select(
        "id", date.alias("date"), F.col("_t").alias("time"), "value").where(F.col("value").isNotNull())
    same = Window.partitionBy("id", "date", "time", "value").orderBy("value")
    # decided together with the place, so the filter stays above the parse
    first = F.when(F.col("time").isNotNull(), F.row_number().over(same)) == 1
    samples = parsed.repartition("id", "date").withColumn("_first", first).where("_first")
    return samples.select(
        "id", "time", "value", "date",
        F.hour("time").alias("hour"),
        F.minute("time").alias("minute"),
        heart_rate_zone("value").alias("zone"),
        heart_rate_zone_order("value").alias("zone_order"),
    )


POUNDS_PER_KG = 2.20462


def parsed_weigh_ins(weight_log: DataFrame) -> DataFrame:
    """Weigh-ins with a readable time."""
    return with_parsed_time(weight_log, "date", "_t").select(
        "id", "log_id", F.col("_t").alias("time"), F.to_date("_t").alias("date"),
        "weight_kg", "weight_pounds", "bmi", "is_manual_report", "export_name",
    ).where(F.col("time").isNotNull())


def newest_weigh_ins(rows: DataFrame) -> DataFrame:
    """One parsed row per (id, log_id), newest archive first, then greatest kg, lb and BMI.

    Weigh-ins without a log id are kept once per distinct value set.
    """
    order = ["export_name", "weight_kg", "weight_pounds", "bmi", "time", "is_manual_report"]
    with_id = rows.where(F.col("log_id").isNotNull()).groupBy("id", "log_id").agg(
        latest_struct(order, ["date"]).alias("w")).select("id", "log_id", "w.*")
    without_id = rows.where(F.col("log_id").isNull()).groupBy(
        "id", "log_id", "time", "date", "weight_kg", "weight_pounds", "bmi").agg(
        F.max("is_manual_report").alias("is_manual_report"), F.max("export_name").alias("export_name"))
    return with_id.select(*rows.columns).unionByName(without_id)


def weight_features(weight_log: DataFrame) -> DataFrame:
    """Canonical weigh-ins with weight in both kilograms and pounds."""
    return both_units(newest_weigh_ins(parsed_weigh_ins(weight_log)))


def both_units(weigh_ins: DataFrame) -> DataFrame:
    """Weigh-ins with each weight in kilograms and pounds, whichever was stored."""
    return weigh_ins.select(
        "id", "log_id", "time", "date",
        F.coalesce(F.col("weight_kg"), F.col("weight_pounds") / POUNDS_PER_KG).alias("weight_kg"),
        F.coalesce(F.col("weight_pounds"), F.col("weight_kg") * POUNDS_PER_KG).alias("weight_pounds"),
        "bmi", "is_manual_report",
    )


def canonical_hourly(hourly: DataFrame, value_columns: list[str]) -> DataFrame:
    """One row per (id, parsed activity_hour): newest archive first, then greatest values."""
    parsed = with_parsed_time(hourly, "activity_hour", "_t").select(
        "id", F.col("_t").alias("activity_hour"), *value_columns, "export_name"
    )
    order = ["export_name", *value_columns]
    best = (
        parsed.groupBy("id", "activity_hour")
        .agg(latest_struct(order, []).alias("w"), parsed_flag("activity_hour"))
        .where("_parsed")
        .select("id", "activity_hour", *[f"w.{c}" for c in value_columns], "w.export_name")
    )
    return best.select(
        "id", "activity_hour",
        F.to_date("activity_hour").alias("date"),
        F.hour("activity_hour").alias("hour"),
        *value_columns, "export_name",
    )


def newest_hours(rows: DataFrame, value_columns: list[str]) -> DataFrame:
    """Canonical hourly rows of several runs reduced to one per (id, activity_hour) again."""
    best = rows.groupBy("id", "activity_hour", "date", "hour").agg(
        latest_struct(["export_name", *value_columns], []).alias("w"))
    return best.select(*[f"w.{c}" if c == "export_name" or c in value_columns else c for c in rows.columns])
