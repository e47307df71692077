"""Edge rules of goals, weekday extremes, anomaly features and the sample stream, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd

from wearspark.operators import  stats
from wearspark.sources.tables import RAW_SCHEMAS
from wearspark.streaming.heart_rate import run_heart_rate_daily_stream


def test_users_with_nights_but_no_sleep_minutes_keep_a_row(spark):
    days = spark.createDataFrame([], "id long, date date, steps long")
    nights = spark.createDataFrame([(7,)], "id long")
    by_weekday = spark.createDataFrame([], "id long, weekday int, avg_hours_asleep double")
    assert [tuple(r) for r in stats.weekday_extremes(days, nights, by_weekday).collect()] == [(7, None, None, None, None)]


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    rows = [(1, f"2025-03-03 10:00:{s:02d}", 60 + s, "archive_2025-04-06") for s in range(12)]
    samples = spark.createDataFrame(rows, "id long, time string, value long, export_name string")
    samples.repartition(3).write.parquet(str(tmp_path / "heart_rate_seconds.parquet"))
    summary = run_heart_rate_daily_stream(spark, str(tmp_path), str(tmp_path / "state")).toPandas()
    assert len(summary) == 1


def test_many_small_sample_files_arrive_in_one_batch(spark, tmp_path):
    # samples made up for the test
    rows = [(1, f"2025-03-05 10:00:{i:02}", 60 + i, "a") for i in range(12)]
    spark.createDataFrame(rows, RAW_SCHEMAS["heart_rate_seconds"]).repartition(6).write.parquet(str(tmp_path / "heart_rate_seconds.parquet"))
    summary = run_heart_rate_daily_stream(spark, str(tmp_path), str(tmp_path / "state")).collect()
    assert [r.measurements for r in summary] == [12]
    assert [x.name for x in (tmp_path / "state" / "daily_updates").iterdir()] == ["batch_id=0"]
