"""The stored calorie forest and the quarantine of unreadable rows."""

from __future__ import annotations

import datetime as dt
from wearspark.plans import jobs
from wearspark.sources.tables import RAW_TIME_COLUMNS

DAYS = ("id long, date date, steps long, total_distance double, very_active_minutes long, fairly_active_minutes long, "
        "lightly_active_minutes long, sedentary_minutes long, calories long")


def days(spark, count: int, first: int = 0):
    start = dt.date(2025, 1, 1)  # made-up days whose calories follow the steps
    return spark.createDataFrame([(i, start + dt.timedelta(days=i), 50 * i, i / 20, i % 60, i % 30, 200, 900, 1500 + 3 * i)
                                  for i in range(first, first + count)], DAYS)


def test_quarantine_holds_every_unreadable_row(spark, odd, tmp_path):
    audit = jobs.export_audit(spark, odd, str(tmp_path / "quarantine")).collect()
    held = {(r.table_name, r.export_name): r["count"] for r in
            spark.read.parquet(str(tmp_path / "quarantine")).groupBy("table_name", "export_name").count().collect()}
    assert held == {(r.table_name, r.export_name): r.unparsed_times for r in audit if r.unparsed_times}
    for table in RAW_TIME_COLUMNS:
        rows = spark.read.parquet(f"{odd}/{table}.parquet").count()
        assert sum(r.row_count for r in audit if r.table_name == table) == rows
