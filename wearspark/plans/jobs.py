"""Named jobs: each takes a SparkSession and an export folder and returns a DataFrame.

These are the entry points a data team schedules.  Each composes the lazy
catalog of canonical tables with one or more operators; parameters keep the
defaults the reports use and can be overridden per call.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.functions.core import with_parsed_time
from wearspark.operators import activity as act
from wearspark.operators import body, canonical, coaching, daily, exports, heart, ml, sleep, stats
from wearspark.plans.catalog import ExportData
from wearspark.session import work_dir
from wearspark.sources import goals as goal_docs
from wearspark.sources.tables import INITIAL_ARCHIVE, RAW_TIME_COLUMNS

EXPORT_TABLES = list(RAW_TIME_COLUMNS)
ID_TABLES = EXPORT_TABLES + ["user_profiles", "goal_files", "goal_edits"]


def _data(spark: SparkSession, data_dir: str) -> ExportData:
    return ExportData(spark, data_dir)


# ---- canonical tables -------------------------------------------------------

def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw time string of the export tables with its parsed timestamp."""
    d = _data(spark, data_dir)
    return canonical.normalize_timestamps(
        [d.raw(t).select(F.col(c).alias("raw")) for t, c in RAW_TIME_COLUMNS.items()]
    )


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows with one canonical steps column and a parsed date."""
    return canonical.resolve_columns(_data(spark, data_dir).raw("daily_activity"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every date present in any export table."""
    d = _data(spark, data_dir)
    dates = [
        with_parsed_time(d.raw(t).select(c), c, "_t").select(F.to_date("_t").alias("date"))
        for t, c in RAW_TIME_COLUMNS.items()
    ]
    u = dates[0]
    for x in dates[1:]:
        u = u.unionByName(x)
    return canonical.calendar_features(u)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical activity days."""
    return _data(spark, data_dir).activity


def sleep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical nights."""
    return _data(spark, data_dir).nights


def heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical heart-rate samples with zones."""
    return _data(spark, data_dir).samples


def weight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical weigh-ins in kilograms and pounds."""
    return _data(spark, data_dir).weigh_ins


def export_audit(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Audit every export of the raw tables, and write the rows with unreadable times to ``quarantine_dir``."""
    d = _data(spark, data_dir)
    path = quarantine_dir or f"{work_dir(spark).rstrip('/')}/wearspark-quarantine-{uuid.uuid4().hex}"
    exports.union_all([exports.unreadable_rows(d.raw(t), t, c) for t, c in RAW_TIME_COLUMNS.items()]).write.mode("overwrite").parquet(path)
    return exports.union_all([exports.audit_table(d.raw(t), t, c) for t, c in RAW_TIME_COLUMNS.items()])


# ---- daily table --------------------------------------------------------------

def heart_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heart-rate summary per user."""
    return _data(spark, data_dir).hr_daily


def scored_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored daily table, computed without writing anything."""
    return _data(spark, data_dir).scored


def merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity days joined with sleep, the day's last weigh-in and heart rate."""
    return _data(spark, data_dir).merged


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component scores and the 0-100 health score of every merged user-day."""
    return daily.health_score(_data(spark, data_dir).merged)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table with numeric gaps filled with 0 (opt-in)."""
    return daily.fill_missing(_data(spark, data_dir).merged)


def filter_user_range(spark: SparkSession, data_dir: str, ids=None, start_date="2025-03-10",
                      end_date="2025-04-06") -> DataFrame:
    """Canonical activity days of chosen users within an inclusive date range."""
    return daily.filter_user_range(_data(spark, data_dir).activity, ids, start_date, end_date)


def user_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date per user over activity, sleep and weight."""
    d = _data(spark, data_dir)
    return daily.user_date_bounds(d.activity, d.nights, d.weigh_ins)


def all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id in any table, ascending."""
    d = _data(spark, data_dir)
    return daily.all_users([d.raw(t) for t in ID_TABLES])


# ---- activity ------------------------------------------------------------------

def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return act.activity_summary(d.activity, daily.health_score(d.merged))


def activity_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_peaks(_data(spark, data_dir).activity)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_distribution(_data(spark, data_dir).activity)


def weekly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.weekly_patterns(_data(spark, data_dir).activity)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.hourly_heatmap(_data(spark, data_dir).hourly_steps)


def hourly_profile(spark: SparkSession, data_dir: str, threshold: float = 500) -> DataFrame:
    return act.hourly_profile(_data(spark, data_dir).hourly_steps, threshold)


def merge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly steps, calories and intensities with the heart rate of the same hour."""
    d = _data(spark, data_dir)
    return act.merge_hourly(*map(d.hourly, ("hourly_steps", "hourly_calories", "hourly_intensities")), d.samples)


def step_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.step_goal_attainment(_data(spark, data_dir).activity)


def achievement_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return act.achievement_badges(d.activity, daily.health_score(d.merged))


def intensity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.intensity_breakdown(_data(spark, data_dir).activity)


def active_percentage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.active_percentage_trend(_data(spark, data_dir).activity)


def steps_trend(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return act.steps_trend(_data(spark, data_dir).activity, n)


def step_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.step_streaks(_data(spark, data_dir).activity)


def active_periods(spark: SparkSession, data_dir: str, threshold: float = 500) -> DataFrame:
    return act.active_periods(act.hourly_profile(_data(spark, data_dir).hourly_steps, threshold))


# ---- weight and body -----------------------------------------------------------

def weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return body.weight_summary(_data(spark, data_dir).weights)


def weight_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return body.weight_change_rate(_data(spark, data_dir).weights)


def bmi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return body.bmi_summary(_data(spark, data_dir).weigh_ins)


def bmi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return body.bmi_distribution(_data(spark, data_dir).weigh_ins)


def bmi_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return body.bmi_classification(d.weigh_ins, d.raw("user_profiles"))


def metabolic_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return body.metabolic_plan(d.weights, d.raw("user_profiles"))


def weight_trend(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return body.weight_trend(_data(spark, data_dir).weights, n)


def asof_weight_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return body.asof_weight_activity(d.weights, d.activity)


def weight_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return stats.weight_activity_correlation(body.asof_weight_activity(d.weights, d.activity))


# ---- coaching --------------------------------------------------------------------

def daily_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return coaching.daily_insights(d.merged_scored, d.activity)


def resolve_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six usable goals for every known user."""
    d = _data(spark, data_dir)
    users = daily.all_users([d.raw(t) for t in ID_TABLES])
    return goal_docs.resolve_goals(users, goal_docs.goals_upsert(d.raw("goal_files"), d.raw("goal_edits")))


def goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    documents = goal_docs.goals_upsert(d.raw("goal_files"), d.raw("goal_edits"))
    return coaching.goal_progress(d.merged_scored, goal_docs.resolve_goals(daily.all_users([d.activity]), documents))


def weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's weeks with averages, the change since the week before and the goals met."""
    d = _data(spark, data_dir)
    return coaching.weekly_digest(d.scored, goal_docs.goals_over_time(d.raw("goal_files"), d.raw("goal_edits")))


def health_components(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return coaching.health_components(daily.health_score(_data(spark, data_dir).merged), date)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return coaching.format_report(_data(spark, data_dir).merged)


def date_range_presets(spark: SparkSession, data_dir: str, as_of=_dt.date(2025, 5, 4)) -> DataFrame:
    return coaching.date_range_presets(user_date_bounds(spark, data_dir), as_of)


# Default comparison periods: (label, first day, last day), inclusive.
DEFAULT_PERIODS = [
    ("march", "2025-03-01", "2025-03-31"),
    ("april", "2025-04-01", "2025-04-30"),
    ("overlap_week", "2025-03-31", "2025-04-06"),
]


def period_comparison(spark: SparkSession, data_dir: str, metric: str = "steps", periods=None) -> DataFrame:
    return stats.period_comparison(_data(spark, data_dir).activity, metric, periods or DEFAULT_PERIODS)


# ---- heart rate ------------------------------------------------------------------

def heart_rate_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart.heart_rate_period_summary(_data(spark, data_dir).hr_daily)


def heart_rate_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart.heart_rate_day_stats(_data(spark, data_dir).samples)


def heart_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart.heart_rate_hourly(_data(spark, data_dir).samples)


def zone_summary(spark: SparkSession, data_dir: str, seconds_per_sample: float = 1.0) -> DataFrame:
    return heart.zone_summary(_data(spark, data_dir).samples, seconds_per_sample)


def zone_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart.zone_breakdown(_data(spark, data_dir).hr_daily)


def zone_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart.zone_daily_average(heart.zone_breakdown(_data(spark, data_dir).hr_daily))


def heart_rate_intraday(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return heart.heart_rate_intraday(_data(spark, data_dir).samples, date)


def heart_rate_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart.heart_rate_rolling_features(_data(spark, data_dir).samples).drop("day_rows")


def pooled_heart_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart.pooled_heart_rate_percentiles(_data(spark, data_dir).samples)


def heart_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.heart_rate_anomalies(_data(spark, data_dir).samples)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.anomaly_summary(heart_rate_anomalies(spark, data_dir))


def top_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.top_anomaly_days(ml.anomaly_summary(heart_rate_anomalies(spark, data_dir)))


# ---- sleep -----------------------------------------------------------------------

def sleep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleep.sleep_summary(_data(spark, data_dir).nights)


def sleep_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleep.sleep_by_weekday(_data(spark, data_dir).nights)


def sleep_quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleep.sleep_quality_distribution(_data(spark, data_dir).nights)


def sleep_trend(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return sleep.sleep_trend(_data(spark, data_dir).nights, n)


def bedtime_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sleep.bedtime_estimate(_data(spark, data_dir).nights)


def sleep_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sleep_activity_correlation(_data(spark, data_dir).merged)


def lagged_sleep_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.lagged_sleep_correlation(_data(spark, data_dir).merged)


def ranked_sleep_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _data(spark, data_dir).merged
    return stats.ranked_sleep_drivers(stats.sleep_activity_correlation(m), stats.lagged_sleep_correlation(m))


def weekday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return stats.weekday_extremes(d.activity, d.nights, sleep.sleep_by_weekday(d.nights))


# ---- statistics -------------------------------------------------------------------

# Histogram bins per metric.
HISTOGRAM_BINS = {"steps": 20, "hours_asleep": 20, "bpm": 30}


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    values = (
        d.activity.select("id", F.lit("steps").alias("metric"), F.col("steps").cast("double").alias("value"))
        .unionByName(d.nights.select("id", F.lit("hours_asleep").alias("metric"), F.col("hours_asleep").alias("value")))
        .unionByName(d.samples.select("id", F.lit("bpm").alias("metric"), F.col("value").cast("double").alias("value")))
    )
    return stats.metric_histogram(values, HISTOGRAM_BINS)


def metric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    values = (
        d.activity.select("id", F.lit("steps").alias("metric"), F.weekday("date").alias("weekday"),
                          F.col("steps").cast("double").alias("value"))
        .unionByName(d.nights.select("id", F.lit("hours_asleep").alias("metric"), F.weekday("date").alias("weekday"),
                                     F.col("hours_asleep").alias("value")))
        .unionByName(sleep.bedtime_estimate(d.nights).select(
            "id", F.lit("bedtime_hour").alias("metric"), F.lit(None).cast("int").alias("weekday"),
            F.col("bedtime_hour").alias("value")))
    )
    return stats.box_stats(values)


def metric_correlation(spark: SparkSession, data_dir: str, x: str = "steps", y: str = "calories") -> DataFrame:
    return stats.correlation_by_user(_data(spark, data_dir).activity, x, y)


# Trend lines the reports draw: (y, x) over the merged table, then over weigh-ins matched to activity.
MERGED_TREND_PAIRS = [
    ("calories", "steps"),
    ("sleep_efficiency", "total_minutes_asleep"),
    ("total_minutes_asleep", "steps"),
    ("sleep_efficiency", "sedentary_minutes"),
]
WEIGHT_TREND_PAIRS = [("weight_kg", "steps"), ("weight_kg", "calories"), ("weight_kg", "mvpa")]


def ols_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)

    def long(df: DataFrame, pairs) -> DataFrame:
        return df.select("id", F.explode(F.array(*[
            F.struct(F.lit(y).alias("y_metric"), F.lit(x).alias("x_metric"), F.col(y).cast("double").alias("y"),
                     F.col(x).cast("double").alias("x"))
            for y, x in pairs
        ])).alias("p")).select("id", "p.*")

    rows = long(d.merged, MERGED_TREND_PAIRS).unionByName(
        long(body.asof_weight_activity(d.weights, d.activity), WEIGHT_TREND_PAIRS)
    )
    return stats.ols_by_user(rows)


def seasonal_decomposition(spark: SparkSession, data_dir: str, metric: str = "steps", period: int = 7) -> DataFrame:
    return stats.seasonal_decomposition(_data(spark, data_dir).activity, metric, period)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.standardize_features(_data(spark, data_dir).activity)


# ---- models ------------------------------------------------------------------------

def day_profile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.day_profile_matrix(_data(spark, data_dir).hourly_steps)


def activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.activity_clusters(ml.day_profile_matrix(_data(spark, data_dir).hourly_steps))


def calorie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.calorie_model(_data(spark, data_dir).activity)


def calorie_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.calorie_model_metrics(_data(spark, data_dir).activity)


def calorie_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.calorie_feature_importance(_data(spark, data_dir).activity)


def score_new_days(spark: SparkSession, data_dir: str, known_archive: str = INITIAL_ARCHIVE) -> DataFrame:
    """Calories of the days that later exports bring, as a stored model of the first archive predicts them."""
    raw = _data(spark, data_dir).raw("daily_activity")
    known, new = [canonical.activity_features(raw.where(c)) for c in (
        F.col("export_name") == known_archive, F.col("export_name") != known_archive)]
    return ml.predict_calories(known, new)


# ---- streaming ---------------------------------------------------------------------

def heart_rate_daily_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily heart-rate summary maintained by a restartable stream over the sample files."""
    from wearspark.plans.ingest import default_output_root
    from wearspark.streaming.heart_rate import run_heart_rate_daily_stream

    root = state_dir or default_output_root(spark, data_dir, "heart-rate-stream")
    return run_heart_rate_daily_stream(spark, data_dir, root)


def similar_users_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most similar other users of every user by correlation of standardised activity profiles."""
    from wearspark.operators.similarity import similar_users_topk as topk

    return topk(stats.standardize_features(_data(spark, data_dir).activity), k)
