"""Page reports: every section of a dashboard page as one long-form table.

A report answers for all users at once; choosing users and an inclusive date
range is an optional filter applied to the canonical tables before any
statistic, as the pages do.  Each section becomes rows of
``(id, section, item, date, value, text)`` so that sections with different
shapes share one schema and one write.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.operators import activity as act
from wearspark.operators import body, coaching, daily, heart, ml, sleep, stats
from wearspark.plans.catalog import ExportData
from wearspark.plans.ingest import stored_tables
from wearspark.session import written_once

REPORT_COLUMNS = ["id", "section", "item", "date", "value", "text"]


def long_rows(df: DataFrame, section: str, items: list[str], date_col: str | None = None,
              text_col: str | None = None, item_col: str | None = None) -> DataFrame:
    """Turn wide result columns into report rows; ``item_col`` names the item when one value column is given."""
    date = F.col(date_col) if date_col else F.lit(None).cast("date")
    text = F.col(text_col).cast("string") if text_col else F.lit(None).cast("string")
    if item_col is not None:
        value = F.col(items[0]).cast("double") if items else F.lit(None).cast("double")
        return df.select(F.col("id").cast("bigint").alias("id"), F.lit(section).alias("section"),
                         F.col(item_col).cast("string").alias("item"), date.alias("date"), value.alias("value"),
                         text.alias("text"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in items
    ]))
    return df.select(F.col("id").cast("bigint").alias("id"), F.lit(section).alias("section"), date.alias("date"),
                     text.alias("text"), rows.alias("r")).select(
        "id", "section", F.col("r.item").alias("item"), "date", F.col("r.value").alias("value"), "text")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts).select(*REPORT_COLUMNS)


class ReportData:
    """Stored processed tables restricted to chosen users and an inclusive date range.

    The tables are laid out by week, so a report of some days reads the files of their weeks only.
    They are built on first use; later reports find them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, ids=None, start_date=None, end_date=None):
        self.raw = ExportData(spark, data_dir).raw
        self.tables = stored_tables(spark, data_dir)
        self.ids, self.start, self.end = ids, start_date, end_date

    def pick(self, df: DataFrame) -> DataFrame:
        return daily.filter_user_range(df, self.ids, self.start, self.end)

    def table(self, name: str) -> DataFrame:
        return self.pick(self.tables.read(name, start=self.start, end=self.end))

    @cached_property
    def activity(self) -> DataFrame:
        return self.table("activity_features")

    @cached_property
    def all_activity(self) -> DataFrame:
        """Activity days of all users and dates."""
        return self.tables.read("activity_features")

    @cached_property
    def nights(self) -> DataFrame:
        return self.table("sleep_features")

    @cached_property
    def samples(self) -> DataFrame:
        return self.table("heart_rate_zones")

    @cached_property
    def weigh_ins(self) -> DataFrame:
        return self.table("weight_features")

    @cached_property
    def weights(self) -> DataFrame:
        return self.weigh_ins.where("weight_kg IS NOT NULL")

    @cached_property
    def hourly_steps(self) -> DataFrame:
        return self.table("hourly_steps")

    @cached_property
    def scored(self) -> DataFrame:
        return self.table("daily")

    @cached_property
    def hr_daily(self) -> DataFrame:
        return self.table("heart_rate_daily")


def _heatmap_rows(hourly_steps: DataFrame) -> DataFrame:
    grid = act.hourly_heatmap(hourly_steps)
    cells = F.explode(F.array(*[
        F.struct(F.format_string("%s %02d:00", F.col("day_name"), F.lit(h)).alias("item"),
                 F.col(f"h{h}").alias("value")) for h in range(24)
    ]))
    return grid.select("id", cells.alias("c")).select(
        "id", F.lit("hourly_heatmap").alias("section"), "c.item", F.lit(None).cast("date").alias("date"),
        "c.value", F.lit(None).cast("string").alias("text"))


def _latest_day_insights(r: ReportData) -> DataFrame:
    """Insights of each user's latest day in range; the calorie rule uses the all-time mean."""
    latest = r.scored.groupBy("id").agg(F.max("date").alias("date"))
    day = r.scored.join(latest, ["id", "date"], "left_semi")
    msgs = coaching.daily_insights(day, r.all_activity)
    named = msgs.withColumn("value", F.lit(None).cast("double")).withColumn("item", F.concat_ws(":", "kind", "code"))
    return long_rows(named, "insights", ["value"], "date", "message", item_col="item")


def overview_report(spark: SparkSession, data_dir: str, ids=None, start_date=None, end_date=None) -> DataFrame:
    """Summary cards, step trend, intensity distribution, hourly heatmap, badges and latest-day insights."""
    r = ReportData(spark, data_dir, ids, start_date, end_date)
    scores = r.scored
    summary = act.activity_summary(r.activity, scores)
    summary_items = [c for c in summary.columns if c not in ("id", "first_date", "last_date")]
    badges = act.achievement_badges(r.activity, scores)
    return _union([
        long_rows(summary, "summary", summary_items),
        long_rows(act.steps_trend(r.activity), "steps_trend", ["steps", "rolling_steps"], "date"),
        long_rows(act.activity_distribution(r.activity), "intensity_distribution", ["avg_minutes"],
                  item_col="activity_type"),
        _heatmap_rows(r.hourly_steps),
        long_rows(badges, "badges", ["value"], text_col="tier", item_col="family"),
        _latest_day_insights(r),
    ])


def activity_report(spark: SparkSession, data_dir: str, ids=None, start_date=None, end_date=None) -> DataFrame:
    """Activity summary, trends, weekday patterns, heatmap, step-calorie correlation, streaks, calorie predictions."""
    r = ReportData(spark, data_dir, ids, start_date, end_date)
    scores = r.scored
    summary = act.activity_summary(r.activity, scores)
    summary_items = [c for c in summary.columns if c not in ("id", "first_date", "last_date")]
    weekly = act.weekly_patterns(r.activity).where(F.col("metric") == "steps")
    predictions = ml.calorie_model(r.all_activity)
    return _union([
        long_rows(summary, "summary", summary_items),
        long_rows(act.steps_trend(r.activity), "steps_trend", ["steps", "rolling_steps"], "date"),
        long_rows(act.active_percentage_trend(r.activity), "active_percentage_trend",
                  ["active_pct", "rolling_active_pct"], "date"),
        long_rows(weekly, "weekday_steps", ["mean"], item_col="day_name"),
        _heatmap_rows(r.hourly_steps),
        long_rows(stats.correlation_by_user(r.activity, "steps", "calories"), "steps_calories_correlation",
                  ["r", "n"]),
        long_rows(act.step_streaks(r.activity), "streaks", ["longest_streak", "latest_streak", "ongoing_streak"]),
        long_rows(r.pick(predictions), "calorie_prediction", ["calories", "predicted"], "date"),
    ])


def sleep_report(spark: SparkSession, data_dir: str, ids=None, start_date=None, end_date=None) -> DataFrame:
    """Sleep summary, trends, weekday means, quality classes, bedtimes and sleep-activity correlations."""
    r = ReportData(spark, data_dir, ids, start_date, end_date)
    corr = stats.sleep_activity_correlation(r.scored).select(
        "id", F.concat_ws(" ~ ", "metric", "sleep_measure").alias("item"), "r")
    return _union([
        long_rows(sleep.sleep_summary(r.nights), "summary",
                  ["avg_hours_asleep", "avg_hours_in_bed", "avg_efficiency_pct", "min_efficiency_pct",
                   "max_efficiency_pct", "pct_nights_7_9", "nights"]),
        long_rows(sleep.sleep_trend(r.nights), "sleep_trend",
                  ["hours_asleep", "hours_in_bed", "rolling_hours_asleep", "rolling_efficiency_pct"], "date"),
        long_rows(sleep.sleep_by_weekday(r.nights), "weekday_sleep", ["avg_hours_asleep"], item_col="day_name"),
        long_rows(sleep.sleep_quality_distribution(r.nights), "quality", ["nights"], item_col="quality"),
        long_rows(sleep.bedtime_estimate(r.nights), "bedtime", ["bedtime_hour"], "date"),
        long_rows(corr, "sleep_activity_correlation", ["r"], item_col="item"),
    ])


def heart_rate_report(spark: SparkSession, data_dir: str, ids=None, start_date=None, end_date=None) -> DataFrame:
    """Period summary, the latest day's samples, zone minutes and anomalous samples."""
    r = ReportData(spark, data_dir, ids, start_date, end_date)
    # a report is one unordered table, so its samples need no order either
    intraday = heart.latest_day(r.samples, r.hr_daily).withColumn("item", F.date_format("time", "HH:mm:ss"))
    anomalies = ml.heart_rate_anomalies(r.samples).where("is_anomaly")
    anomalies = anomalies.withColumn("item", F.date_format("time", "HH:mm:ss"))
    return _union([
        long_rows(heart.heart_rate_period_summary(r.hr_daily), "summary",
                  ["mean_avg", "mean_min", "mean_max", "mean_resting", "days"]),
        long_rows(intraday, "intraday", ["value"], "date", "zone", item_col="item"),
        long_rows(heart.zone_summary(r.samples), "zone_minutes", ["minutes"], item_col="zone"),
        long_rows(anomalies, "anomalous_samples", ["value"], "date", item_col="item"),
    ])


def weight_report(spark: SparkSession, data_dir: str, ids=None, start_date=None, end_date=None) -> DataFrame:
    """Weight and BMI summaries, trend, change rate, weight-activity correlation and calorie plan."""
    r = ReportData(spark, data_dir, ids, start_date, end_date)
    profiles = r.raw("user_profiles")
    trend = body.weight_trend(r.weights).withColumn("date", F.to_date("time"))
    rate = body.weight_change_rate(r.weights)
    return _union([
        long_rows(body.weight_summary(r.weights), "weight_summary",
                  ["first_kg", "latest_kg", "change_kg", "mean_kg", "min_kg", "max_kg", "weigh_ins"]),
        long_rows(body.bmi_summary(r.weigh_ins), "bmi_summary",
                  ["first_bmi", "latest_bmi", "change_bmi", "mean_bmi"], text_col="category"),
        long_rows(trend, "weight_trend", ["weight_kg", "rolling_kg"], "date"),
        long_rows(rate, "change_rate", ["days", "change_kg", "kg_per_week"], text_col="pace"),
        long_rows(stats.weight_activity_correlation(body.asof_weight_activity(r.weights, r.activity)),
                  "weight_activity_correlation", ["r"], item_col="metric"),
        long_rows(body.metabolic_plan(r.weights, profiles), "calorie_plan",
                  ["bmi", "bmr", "tdee", "lose_calories", "maintain_calories", "gain_calories"]),
    ])


def anomaly_report(spark: SparkSession, data_dir: str, ids=None, start_date=None, end_date=None) -> DataFrame:
    """Anomalous samples, daily anomaly rates and the five days with the highest rate per user."""
    r = ReportData(spark, data_dir, ids, start_date, end_date)
    scored = written_once(ml.heart_rate_anomalies(r.samples))
    summary = ml.anomaly_summary(scored)
    top = ml.top_anomaly_days(summary).withColumn("item", F.format_string("rank %d", F.col("rank")))
    flagged = scored.where("is_anomaly").withColumn("item", F.date_format("time", "HH:mm:ss"))
    return _union([
        long_rows(flagged, "anomalous_samples", ["value"], "date", item_col="item"),
        long_rows(summary, "daily_rate", ["anomalies", "scored", "pct"], "date"),
        long_rows(top, "top_days", ["pct"], "date", item_col="item"),
    ])
