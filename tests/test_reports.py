"""Values of every section of the page reports, on exports made up for the tests."""

from __future__ import annotations

import pytest

from wearspark.plans import reports
from wearspark.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("reports")
    days = range(1, 15)
    rows = {
        "daily_activity": [(1, f"2025-04-{d:02}", 1000 * d, None, d / 2, d, 10, 60, 900, 1800 + 20 * d, "a") for d in days],
        "sleep_log": [(1, f"2025-04-{d:02}", 1, 400 + 5 * d, 500, "a") for d in days],
        "weight_log": [(1, f"2025-04-{d:02} 07:00:00", 80.0 - d / 10, None, None, 25.0, True, d, "a") for d in days],
        "heart_rate_seconds": [(1, f"2025-04-{d:02} 10:{m:02}:00", 190 if (d, m) == (9, 30) else 60 + m % 5, "a") for d in days for m in range(60)],
        "hourly_steps": [(1, f"2025-04-{d:02} 08:00:00", 100 * d, "a") for d in days],
        "user_profiles": [(1, 180.0, 40, "male", "sedentary")],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def values(report) -> dict:
    return {(r.section, r.item, str(r.date) if r.date else None): r.text if r.value is None else round(r.value, 4) for r in report.collect()}


EXPECTED = {
    "overview_report": {
        ("summary", "avg_steps", None): 10000.0, ("steps_trend", "steps", "2025-04-10"): 10000.0,
        ("intensity_distribution", "Sedentary", None): 900.0, ("hourly_heatmap", "Monday 08:00", None): 700.0,
        ("insights", "achievement:steps_goal", "2025-04-13"): "You reached 10,000 steps.",
    },
    "activity_report": {
        ("steps_trend", "steps", "2025-04-07"): 7000.0, ("weekday_steps", "Wednesday", None): 9000.0,
        ("steps_calories_correlation", "r", None): 1.0, ("streaks", "longest_streak", None): 4.0,
        ("active_percentage_trend", "active_pct", "2025-04-10"): round(100 * 80 / 980, 4),
    },
    "sleep_report": {
        ("summary", "nights", None): 7.0, ("sleep_trend", "hours_in_bed", "2025-04-08"): round(500 / 60, 4),
        ("weekday_sleep", "Thursday", None): 7.5, ("sleep_activity_correlation", "steps ~ total_minutes_asleep", None): 1.0,
    },
    "heart_rate_report": {
        ("summary", "mean_max", None): round((6 * 64 + 190) / 7, 4), ("intraday", "10:03:00", "2025-04-13"): 63.0,
        ("zone_minutes", "Abnormal", None): round(1 / 60, 4), ("anomalous_samples", "10:30:00", "2025-04-09"): 190.0,
    },
    "weight_report": {
        ("weight_summary", "change_kg", None): -0.6, ("weight_trend", "weight_kg", "2025-04-07"): 79.3,
        ("change_rate", "kg_per_week", None): -0.7, ("weight_activity_correlation", "steps", None): -1.0,
    },
    "anomaly_report": {
        ("anomalous_samples", "10:30:00", "2025-04-09"): 190.0, ("daily_rate", "scored", "2025-04-09"): 56.0,
    },
}


@pytest.mark.parametrize("job", EXPECTED)
def test_sections_hold_the_values_of_the_chosen_week(spark, folder, job):
    found = values(getattr(reports, job)(spark, folder, ids=[1], start_date="2025-04-07", end_date="2025-04-13"))
    assert {k: found.get(k) for k in EXPECTED[job]} == EXPECTED[job], sorted(map(str, found))[:80]
    assert all(day is None or "2025-04-07" <= day <= "2025-04-13" for _, _, day in found)
