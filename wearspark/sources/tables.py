"""Raw export tables: declared schemas and readers.

Exports are read by column name with declared types, never by position, so an
export with extra or reordered columns still loads.  CSV exports are read by
``wearspark.sources.export_tree``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wearspark.session import path_exists

L, D, S, B, I = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "daily_activity": _schema(
        ("id", L), ("activity_date", S), ("total_steps", L), ("steps", L), ("total_distance", D),
        ("very_active_minutes", L), ("fairly_active_minutes", L), ("lightly_active_minutes", L),
        ("sedentary_minutes", L), ("calories", L), ("export_name", S),
    ),
    "sleep_log": _schema(
        ("id", L), ("sleep_day", S), ("total_sleep_records", L), ("total_minutes_asleep", L),
        ("total_time_in_bed", L), ("export_name", S),
    ),
    "heart_rate_seconds": _schema(("id", L), ("time", S), ("value", L), ("export_name", S)),
    "weight_log": _schema(
        ("id", L), ("date", S), ("weight_kg", D), ("weight_pounds", D), ("fat", L), ("bmi", D),
        ("is_manual_report", B), ("log_id", L), ("export_name", S),
    ),
    "hourly_steps": _schema(("id", L), ("activity_hour", S), ("step_total", L), ("export_name", S)),
    "hourly_calories": _schema(("id", L), ("activity_hour", S), ("calories", L), ("export_name", S)),
    "hourly_intensities": _schema(
        ("id", L), ("activity_hour", S), ("total_intensity", L), ("average_intensity", D), ("export_name", S),
    ),
    "user_profiles": _schema(("id", L), ("height_cm", D), ("age", I), ("gender", S), ("activity_level", S)),
    "goal_files": _schema(("id", L), ("body", S)),
    "goal_edits": _schema(("id", L), ("saved_at", S), ("body", S)),
}

# The raw time column of each export table.
RAW_TIME_COLUMNS = {
    "daily_activity": "activity_date",
    "sleep_log": "sleep_day",
    "heart_rate_seconds": "time",
    "weight_log": "date",
    "hourly_steps": "activity_hour",
    "hourly_calories": "activity_hour",
    "hourly_intensities": "activity_hour",
}

# The archive that the first stored tables and models are built from.
INITIAL_ARCHIVE = "archive_2025-04-06"

# The value column of each hourly table.
HOURLY_VALUE_COLUMNS = {
    "hourly_steps": ["step_total"],
    "hourly_calories": ["calories"],
    "hourly_intensities": ["total_intensity", "average_intensity"],
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """One Parquet export table with its declared schema, or None if the folder lacks it.

    Columns are bound by name, so a declared column that an export lacks (for
    example the older ``steps`` header) reads as NULL.
    """
    path = table_path(data_dir, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path) if path_exists(spark, path) else None
