"""Samples are the largest table: each one is parsed once and shuffled once on its way to a daily summary or a stored week."""

from __future__ import annotations

from pyspark.sql import functions as F

from wearspark.operators import canonical, daily
from wearspark.sources.tables import RAW_SCHEMAS
from wearspark.sources.weekly import in_weeks


def _samples(spark, folder):
    rows = spark.read.schema(RAW_SCHEMAS["heart_rate_seconds"]).parquet(f"{folder}/heart_rate_seconds.parquet")
    return canonical.heart_rate_zones(rows)


def test_daily_summaries_of_raw_samples_take_one_shuffle_and_one_parse(spark, sf001):
    days = daily.heart_rate_daily(_samples(spark, sf001))
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    joined = spark.range(1).select("id", F.date_from_unix_date(F.col("id").cast("int")).alias("date")).join(days, ["id", "date"], "left")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("M/d/yyyy h:mm:ss a") == 1


def test_samples_are_stored_by_week_without_another_shuffle(spark, sf001):
    plan = in_weeks(_samples(spark, sf001), by_day=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
