"""Boundary and worked examples of the rules, on small rows built here.

All rows in this module are made up for the tests; ids, times and values do
not come from any real export.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearspark.operators import activity as act
from wearspark.operators import body, canonical, coaching, daily, sleep, stats
from wearspark.sources.tables import RAW_SCHEMAS


def raw(spark, name, rows):
    """A raw export table from dicts; absent columns are NULL."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def activity_row(i, date, steps=8000, very=10, fairly=20, lightly=70, sed=900, cal=2000, dist=5.0,
                 export="archive_2025-05-05"):
    return dict(id=i, activity_date=date, total_steps=steps, total_distance=dist, very_active_minutes=very,
                fairly_active_minutes=fairly, lightly_active_minutes=lightly, sedentary_minutes=sed, calories=cal,
                export_name=export)


def test_time_formats_agree_and_junk_is_null(spark):
    df = spark.createDataFrame(
        [(s,) for s in ["1/2/2024 12:00:00 AM", "1/2/2024", "2024-01-02", " 2024-01-02T00:00:00 ", "junk",
                        "2025-02-30", "2025-01-01 25:00:00", "1/2/2024 0:00:00 AM", "12/31/2024 12:30:00 pm", "NA",
                        ""]],
        "raw string",
    )
    got = {r.raw: r.parsed for r in canonical.normalize_timestamps([df]).collect()}
    midnight = dt.datetime(2024, 1, 2)
    assert got["1/2/2024 12:00:00 AM"] == got["1/2/2024"] == got["2024-01-02"] == midnight
    assert got[" 2024-01-02T00:00:00 "] == midnight
    assert got["12/31/2024 12:30:00 pm"] == dt.datetime(2024, 12, 31, 12, 30)
    for bad in ["junk", "2025-02-30", "2025-01-01 25:00:00", "1/2/2024 0:00:00 AM", "NA", ""]:
        assert got[bad] is None


def test_calendar_uses_iso_week_and_calendar_year(spark):
    r = canonical.calendar_features(spark.createDataFrame([(dt.date(2024, 12, 30),)], "date date")).first()
    assert (r.day_name, r.month_name, r.year, r.weekday, r.iso_week) == ("Monday", "December", 2024, 0, 1)


def test_activity_ratios_and_newest_archive_wins(spark):
    rows = [
        activity_row(1, "3/3/2025", very=10, fairly=20, lightly=70, sed=900, export="archive_2025-04-06"),
        activity_row(1, "2025-03-03", steps=9000, very=10, fairly=20, lightly=70, sed=900),
        activity_row(1, "2025-03-03", steps=9000, very=10, fairly=20, lightly=70, sed=900),
        activity_row(2, "2025-03-04", very=0, fairly=0, lightly=0, sed=1440),
        activity_row(3, "#VALUE!"),
    ]
    out = {r.id: r for r in canonical.activity_features(raw(spark, "daily_activity", rows)).collect()}
    assert set(out) == {1, 2}
    assert out[1].steps == 9000 and out[1].export_name == "archive_2025-05-05"
    assert (out[1].active_ratio, out[1].intensity_ratio) == (0.1, 0.4)
    assert (out[2].active_ratio, out[2].intensity_ratio) == (0.0, None)


def test_older_steps_header_is_used_when_newer_is_missing(spark):
    rows = [dict(id=1, activity_date="3/3/2025", steps=1234, export_name="archive_2025-04-06")]
    assert canonical.resolve_columns(raw(spark, "daily_activity", rows)).first().steps == 1234


def test_sleep_efficiency_rounds_before_percentage(spark):
    rows = [dict(id=1, sleep_day="3/3/2025 12:00:00 AM", total_minutes_asleep=400, total_time_in_bed=450,
                 total_sleep_records=1, export_name="a")]
    r = canonical.sleep_features(raw(spark, "sleep_log", rows)).first()
    assert (r.sleep_efficiency, r.sleep_efficiency_pct) == (0.8889, 88.89)


def test_heart_rate_zone_bins_are_right_closed(spark):
    values = [0, 60, 61, 70, 85, 100, 300, 301]
    rows = [dict(id=1, time=f"2025-03-03 10:00:{i:02d}", value=v, export_name="a") for i, v in enumerate(values)]
    got = {r.value: r.zone for r in canonical.heart_rate_zones(raw(spark, "heart_rate_seconds", rows)).collect()}
    assert got == {0: None, 60: "Rest", 61: "Fat Burn", 70: "Fat Burn", 85: "Cardio", 100: "Peak",
                   300: "Abnormal", 301: None}


def test_same_instant_in_two_styles_counts_once(spark):
    rows = [dict(id=1, time="3/3/2025 1:00:00 PM", value=70, export_name="a"),
            dict(id=1, time="2025-03-03 13:00:00", value=70, export_name="b"),
            dict(id=1, time="2025-03-03 13:00:00", value=71, export_name="b")]
    assert canonical.heart_rate_zones(raw(spark, "heart_rate_seconds", rows)).count() == 2


def test_daily_heart_rate_summary_example(spark):
    rows = [dict(id=1, time=f"2025-03-03 10:00:{i:02d}", value=v, export_name="a")
            for i, v in enumerate([50, 60, 70, 80, 90, 110])]
    r = daily.heart_rate_daily(canonical.heart_rate_zones(raw(spark, "heart_rate_seconds", rows))).first()
    assert (r.avg_heart_rate, r.resting_heart_rate, r.measurements) == (76.7, 52.5, 6)
    assert (r.time_in_rest_zone, r.time_in_fat_burn_zone, r.time_in_cardio_zone, r.time_in_peak_zone) == (2, 1, 1, 1)


def score_row(spark, **kw):
    cols = {c: None for c in daily.MERGED_COLUMNS}
    cols.update(id=1, date=dt.date(2025, 3, 3))
    cols.update(kw)
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("id", "bigint"), ("date", "date"), ("steps", "bigint"), ("total_distance", "double"),
        ("very_active_minutes", "bigint"), ("fairly_active_minutes", "bigint"), ("lightly_active_minutes", "bigint"),
        ("sedentary_minutes", "bigint"), ("calories", "bigint"), ("total_minutes_asleep", "bigint"),
        ("total_time_in_bed", "bigint"), ("sleep_efficiency", "double"), ("weight_kg", "double"), ("bmi", "double"),
        ("avg_heart_rate", "double"), ("min_heart_rate", "bigint"), ("max_heart_rate", "bigint"),
        ("resting_heart_rate", "double"), ("time_in_rest_zone", "bigint"), ("time_in_fat_burn_zone", "bigint"),
        ("time_in_cardio_zone", "bigint"), ("time_in_peak_zone", "bigint"), ("measurements", "bigint")])
    return spark.createDataFrame([tuple(cols[c] for c in daily.MERGED_COLUMNS)], schema)


def test_health_score_examples(spark):
    r = daily.health_score(score_row(spark, steps=5000, very_active_minutes=5, fairly_active_minutes=5,
                                     total_minutes_asleep=450, sleep_efficiency=0.9, resting_heart_rate=70.0)).first()
    assert (r.steps_score, r.activity_score, round(r.sleep_score, 9), r.heart_rate_score, r.health_score) == \
        (50.0, 50.0, 62.0, 50.0, 53.0)
    empty = daily.health_score(score_row(spark)).first()
    assert (empty.steps_score, empty.activity_score, empty.sleep_score, empty.heart_rate_score,
            empty.health_score) == (0.0, 0.0, 0.0, 40.0, 8.0)
    hr = [daily.health_score(score_row(spark, resting_heart_rate=v)).first().heart_rate_score for v in (40.0, 100.0,
                                                                                                       101.0)]
    assert hr == [100.0, 0.0, 40.0]


def test_merge_keeps_users_apart_and_joins_late_weigh_in(spark):
    act_rows = [activity_row(1, "2025-03-03"), activity_row(2, "2025-03-03")]
    sleep_rows = [dict(id=1, sleep_day="2025-03-03 00:00:00", total_minutes_asleep=400, total_time_in_bed=450,
                       total_sleep_records=1, export_name="a")] * 2
    hr_rows = [dict(id=1, time="2025-03-03 10:00:00", value=60, export_name="a"),
               dict(id=2, time="2025-03-03 10:00:00", value=90, export_name="a")]
    w_rows = [dict(id=1, date="3/3/2025 11:59:59 PM", weight_kg=80.0, log_id=7, export_name="a")]
    merged = daily.merge_daily(
        canonical.activity_features(raw(spark, "daily_activity", act_rows)),
        canonical.sleep_features(raw(spark, "sleep_log", sleep_rows)),
        canonical.weight_features(raw(spark, "weight_log", w_rows)),
        daily.heart_rate_daily(canonical.heart_rate_zones(raw(spark, "heart_rate_seconds", hr_rows))),
    )
    out = {r.id: r for r in merged.collect()}
    assert len(out) == 2
    assert (out[1].avg_heart_rate, out[2].avg_heart_rate) == (60.0, 90.0)
    assert out[1].weight_kg == 80.0 and out[2].weight_kg is None
    assert out[1].total_minutes_asleep == 400


def test_fill_missing_zero_fills_only_numbers(spark):
    r = daily.fill_missing(score_row(spark, steps=5)).first()
    assert r.steps == 5 and r.total_minutes_asleep == 0 and r.sleep_efficiency == 0.0 and r.date is not None


def test_bedtime_examples(spark):
    nights = spark.createDataFrame([(1, dt.date(2025, 3, 3), 420, 450), (1, dt.date(2025, 3, 4), 420, 420)],
                                   "id bigint, date date, total_minutes_asleep bigint, total_time_in_bed bigint")
    got = [r.bedtime_hour for r in sleep.bedtime_estimate(nights).orderBy("date").collect()]
    assert got == [23.5, 24.0]


def test_display_text(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2025, 3, 3), 125.9, 1234.9, None), (1, dt.date(2025, 3, 4), -1.0, None, 2500.0)],
        "id bigint, date date, total_minutes_asleep double, steps double, calories double")
    got = [(r.asleep_text, r.steps_text, r.calories_text) for r in coaching.format_report(df).orderBy("date").collect()]
    assert got == [("02:05", "1,234", "N/A"), ("00:00", "N/A", "2,500")]


def test_nearest_activity_day_prefers_earlier_on_tie(spark):
    days = canonical.activity_features(raw(spark, "daily_activity", [activity_row(1, "2024-01-01"),
                                                                      activity_row(1, "2024-01-03")]))
    w = canonical.weight_features(raw(spark, "weight_log", [
        dict(id=1, date="2024-01-02 00:00:00", weight_kg=80.0, log_id=1, export_name="a"),
        dict(id=1, date="2024-01-02 00:00:01", weight_kg=81.0, log_id=2, export_name="a"),
        dict(id=2, date="2024-01-02 00:00:01", weight_kg=60.0, log_id=3, export_name="a")]))
    got = {(r.id, r.weight_kg): r.activity_date for r in body.asof_weight_activity(w, days).collect()}
    assert got == {(1, 80.0): dt.date(2024, 1, 1), (1, 81.0): dt.date(2024, 1, 3), (2, 60.0): None}


def test_goal_progress_clamps_and_guards(spark):
    merged = spark.createDataFrame(
        [(1, dt.date(2025, 3, 3), 5000, 0, 0, None, None, 2000, 50.0),
         (1, dt.date(2025, 3, 4), 12000, 0, 0, None, None, None, 50.0)],
        "id bigint, date date, steps bigint, very_active_minutes bigint, fairly_active_minutes bigint, "
        "total_minutes_asleep bigint, sleep_efficiency double, calories bigint, health_score double")
    goals = spark.createDataFrame([(1, 10000, 0, 8.0, 0.85, 2500, 75.0)],
                                  "id bigint, steps bigint, active_minutes bigint, sleep_hours double, "
                                  "sleep_efficiency double, calories bigint, health_score double")
    got = {(r.date.day, r.goal): r.progress for r in coaching.goal_progress(merged, goals).collect()}
    assert got[(3, "steps")] == 50.0 and got[(4, "steps")] == 100.0
    assert got[(3, "active_minutes")] == 0.0 and got[(3, "sleep_hours")] == 0.0 and got[(4, "calories")] == 0.0


def test_metabolic_plan_example(spark):
    weights = spark.createDataFrame([(1, dt.datetime(2025, 3, 3, 8), 70.0), (2, dt.datetime(2025, 3, 3, 8), 70.0),
                                     (3, dt.datetime(2025, 3, 3, 8), 70.0)],
                                    "id bigint, time timestamp_ntz, weight_kg double")
    profiles = spark.createDataFrame(
        [(1, 170.0, 30, " Male ", "moderately_active"), (2, 170.0, 30, "female", "MODERATELY_ACTIVE"),
         (3, 170.0, 30, "other", "sedentary")],
        "id bigint, height_cm double, age int, gender string, activity_level string")
    out = {r.id: r for r in body.metabolic_plan(weights, profiles).collect()}
    assert (out[1].bmi, out[1].bmr, out[1].tdee) == (24.2, 1617.5, 2507)
    assert (out[2].bmr, out[2].tdee, out[2].lose_calories, out[2].gain_calories) == (1451.5, 2250, 1750, 2750)
    assert out[3].bmr is None and out[3].tdee is None


def test_bmi_edges_differ_by_report(spark):
    w = spark.createDataFrame([(1, 1, dt.datetime(2025, 3, 3), dt.date(2025, 3, 3), 72.25, 25.0)],
                              "id bigint, log_id bigint, time timestamp_ntz, date date, weight_kg double, bmi double")
    assert body.bmi_summary(w).first().category == "Overweight"
    dist = {r.category: r.weigh_ins for r in body.bmi_distribution(w).collect()}
    assert dist == {"Underweight": 0, "Normal": 1, "Overweight": 0, "Obese": 0}
    profiles = spark.createDataFrame([(1, 170.0)], "id bigint, height_cm double")
    assert body.bmi_classification(w, profiles).first().category == "Overweight"


def test_weight_change_rate_uses_whole_elapsed_days(spark):
    w = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 8), 80.0), (1, dt.datetime(2025, 1, 15, 7), 78.0)],
                              "id bigint, time timestamp_ntz, weight_kg double")
    r = body.weight_change_rate(w).first()
    assert r.days == 13 and round(r.kg_per_week, 4) == -1.0769 and r.pace == "fast"


def test_weight_trend_window(spark):
    w = spark.createDataFrame([(1, dt.datetime(2025, 1, d), float(kg)) for d, kg in [(1, 80), (2, 82), (3, 84)]],
                              "id bigint, time timestamp_ntz, weight_kg double").withColumn("bmi", F.lit(None))
    seven = [r.rolling_kg for r in body.weight_trend(w, 7).orderBy("time").collect()]
    three = [r.rolling_kg for r in body.weight_trend(w, 3).orderBy("time").collect()]
    assert seven == [80.0, 82.0, 84.0] and three == [80.0, 81.0, 82.0]


def test_correlation_is_null_for_constant_or_single_rows(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 5, 20), (2, 3, 4)], "id bigint, steps bigint, calories bigint")
    got = {r.id: (r.r, r.n) for r in stats.correlation_by_user(df, "steps", "calories").collect()}
    assert got == {1: (None, 2), 2: (None, 1)}


def test_step_streaks_example(spark):
    steps = [10000, 12000, 9999, 10000, 11000, 15000, 500]
    days = spark.createDataFrame([(1, dt.date(2025, 3, i + 1), s) for i, s in enumerate(steps)],
                                 "id bigint, date date, steps bigint")
    r = act.step_streaks(days).first()
    assert (r.longest_streak, r.latest_streak, r.ongoing_streak) == (3, 3, 0)


def test_active_periods_example(spark):
    profile = spark.createDataFrame([(1, h, m) for h, m in [(0, 800.0), (7, 600.0), (8, 501.0), (9, 500.0),
                                                             (23, 700.0)]],
                                    "id bigint, hour int, mean_steps double").withColumn(
        "is_active", F.col("mean_steps") > 500)
    got = [r.label for r in act.active_periods(profile).orderBy("start_hour").collect()]
    assert got == ["00:00 - 00:59", "07:00 - 08:59", "23:00 - 23:59"]


def test_badge_tiers_at_thresholds(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2025, 3, 1), 20000, 30, 30, 3500), (2, dt.date(2025, 3, 1), 14999, 10, 10, 2499)],
        "id bigint, date date, steps bigint, very_active_minutes bigint, fairly_active_minutes bigint, "
        "calories bigint")
    scores = spark.createDataFrame([(1, dt.date(2025, 3, 1), 90.0), (2, dt.date(2025, 3, 1), 69.9)],
                                   "id bigint, date date, health_score double")
    got = {(r.id, r.family): r.tier for r in act.achievement_badges(days, scores).collect()}
    assert got[(1, "max_daily_steps")] == "Gold" and got[(1, "max_daily_mvpa")] == "Silver"
    assert got[(1, "max_health_score")] == "Gold" and got[(1, "max_daily_calories")] == "Gold"
    assert got[(2, "max_daily_steps")] == "Bronze" and (2, "max_daily_calories") not in got
    assert (2, "max_health_score") not in got


def test_seasonal_decomposition_recovers_planted_parts(spark):
    s = [3, -1, -2, 0, 1, 2, -3]
    rows = [(1, dt.date(2025, 3, 1) + dt.timedelta(days=i), 100 + 10 * i + s[i % 7]) for i in range(14)]
    rows += [(2, dt.date(2025, 3, 1) + dt.timedelta(days=i), 100 + i) for i in range(13)]
    days = spark.createDataFrame(rows, "id bigint, date date, steps bigint")
    out = stats.seasonal_decomposition(days).orderBy("position").collect()
    assert {r.id for r in out} == {1}
    for r in out:
        assert r.trend == pytest.approx(100 + 10 * r.position, abs=1e-9)
        assert r.seasonal == pytest.approx(s[r.position % 7], abs=1e-9)
        assert r.residual == pytest.approx(0, abs=1e-9)


def test_histogram_puts_maximum_in_last_bin(spark):
    values = spark.createDataFrame([(1, "steps", float(v)) for v in [0, 4, 5, 10, 20]] + [(2, "steps", 7.0)],
                                   "id bigint, metric string, value double")
    out = stats.metric_histogram(values, {"steps": 4})
    got = {(r.id, r.bin): r["count"] for r in out.collect()}
    assert got == {(1, 1): 2, (1, 2): 1, (1, 3): 1, (1, 4): 1, (2, 1): 1}


def test_presets_are_clamped_and_inverted_ranges_dropped(spark):
    bounds = spark.createDataFrame([(1, dt.date(2025, 4, 30), dt.date(2025, 5, 10)),
                                    (2, dt.date(2025, 1, 1), dt.date(2025, 1, 31))],
                                   "id bigint, first_date date, last_date date")
    got = {(r.id, r.preset): (r.start_date, r.end_date) for r in coaching.date_range_presets(bounds).collect()}
    assert got[(1, "last_7_days")] == (dt.date(2025, 4, 30), dt.date(2025, 5, 4))
    assert got[(1, "this_week")] == (dt.date(2025, 4, 30), dt.date(2025, 5, 4))
    assert got[(1, "this_month")] == (dt.date(2025, 5, 1), dt.date(2025, 5, 4))
    assert (2, "last_90_days") not in got and got[(2, "all_time")] == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def test_period_comparison_counts_overlaps_in_each_period(spark):
    days = spark.createDataFrame([(1, dt.date(2025, 3, 31), 10), (1, dt.date(2025, 4, 1), 20)],
                                 "id bigint, date date, steps bigint")
    periods = [("march", "2025-03-01", "2025-03-31"), ("week", "2025-03-31", "2025-04-06")]
    got = {r.label: (r.days, r.total, r.median) for r in stats.period_comparison(days, "steps", periods).collect()}
    assert got == {"march": (1, 10.0, 10.0), "week": (2, 30.0, 15.0)}


def test_insight_messages_skip_missing_sleep_and_heart_rate(spark):
    merged = score_row(spark, steps=12000, very_active_minutes=40, fairly_active_minutes=0, calories=2000)
    scored = merged.select(*daily.MERGED_COLUMNS, *daily.score_columns())
    days = spark.createDataFrame([(1, 1000)], "id bigint, calories bigint")
    out = coaching.daily_insights(scored, days).collect()
    codes = {(r.kind, r.code) for r in out}
    assert {("achievement", code) for code in ("steps_goal", "mvpa_goal", "calories_high")} <= codes
    assert not any(r.topic in ("sleep", "efficiency", "heart_rate") for r in out)
    seqs = sorted(r.seq for r in out if r.kind == "summary")
    assert seqs == list(range(1, len(seqs) + 1))
