"""Bringing processed tables up to date equals building them anew."""

from __future__ import annotations

from pyspark.sql import functions as F

from wearspark.plans import ingest
from wearspark.plans.catalog import ExportData
from wearspark.sources.weekly import WeeklyTables


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refreshed_tables_equal_a_full_build(spark, sf001, tmp_path):
    old, whole = str(tmp_path / "refreshed"), str(tmp_path / "whole")
    ingest.build_daily_table(spark, sf001, old, exports=F.col("export_name") == ingest.INITIAL_ARCHIVE)
    before = {(r.id, r.date): r for r in WeeklyTables.latest(spark, old).read("daily").collect()}
    changes = ingest.refresh_daily_table(spark, sf001, old).collect()
    built = ingest.build_daily_table(spark, sf001, whole)
    refreshed, expected = WeeklyTables.latest(spark, old), WeeklyTables.latest(spark, whole)
    assert set(refreshed.layout) == set(expected.layout) and len(expected.layout) == 11
    for table in expected.layout:
        assert same(refreshed.read(table), expected.read(table)), table
    assert len(changes) == built.count() and {r.change for r in changes} == {"new", "updated", "unchanged"}
    for r in changes:
        then = before.get((r.id, r.date))
        assert r.change == ("new" if then is None else "unchanged" if tuple(then) == tuple(r)[:-1] else "updated")

    layout = refreshed.layout
    again = ingest.refresh_daily_table(spark, sf001, old)
    assert {r.change for r in again.select("change").distinct().collect()} == {"unchanged"}
    assert WeeklyTables.latest(spark, old).layout == layout


def test_late_rows_change_older_days_and_a_stopped_run_changes_nothing(spark, tmp_path):
    # made-up exports: the second brings a late night, moves a weigh-in to another day and adds a sample
    from wearspark.sources.tables import RAW_SCHEMAS

    rows = {
        "daily_activity": [(1, "2025-03-05", 9000, None, 5.0, 1, 2, 3, 4, 2000, "a"), (1, "2025-04-09", 100, None, 5.0, 1, 2, 3, 4, 2000, "b")],
        "sleep_log": [(1, "2025-03-05", 1, 400, 420, "b")],
        "weight_log": [(1, "2025-03-05", 80.0, None, None, 25.0, True, 7, "a"), (1, "2025-03-20", 81.0, None, None, 25.0, True, 7, "b")],
        "heart_rate_seconds": [(1, "2025-03-05 10:00:00", 70, "a"), (1, "3/5/2025 10:00:00 AM", 70, "b"), (1, "2025-03-05 10:00:01", 90, "b")],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    out = str(tmp_path / "out")
    built = ingest.build_daily_table(spark, str(tmp_path / "in"), out, exports=F.col("export_name") == "a")
    assert [(r.weight_kg, r.total_minutes_asleep, r.measurements) for r in built.collect()] == [(80.0, None, 1)]
    files = {p for p in (tmp_path / "out" / "data").rglob("*.parquet")}

    class Stopped(ExportData):
        @property
        def samples(self):
            raise RuntimeError("stopped")

    try:
        ingest.bring_up_to_date(spark, out, Stopped(spark, str(tmp_path / "in"), exports=F.col("export_name") == "b"))
    except RuntimeError:
        pass
    assert same(ingest.reload_or_rebuild(spark, "unused", out), built)
    later = ingest.bring_up_to_date(spark, out, ExportData(spark, str(tmp_path / "in"), exports=F.col("export_name") == "b"))
    got = {(str(r.date), r.weight_kg, r.total_minutes_asleep, r.measurements, r.change) for r in later.collect()}
    assert got == {("2025-03-05", None, 400, 2, "updated"), ("2025-04-09", None, None, None, "new")}
    assert all(p.exists() for p in files)


def test_a_date_range_reads_only_its_weeks(spark, sf001, tmp_path):
    ingest.build_daily_table(spark, sf001, str(tmp_path / "out"))
    tables = WeeklyTables.latest(spark, str(tmp_path / "out"))
    part = tables.read("heart_rate_zones", start="2025-04-09", end="2025-04-10")
    assert part.inputFiles() and all("week=2025-04-07" in file for file in part.inputFiles())
    assert {str(r.d) for r in part.select(F.date_trunc("week", "date").cast("date").alias("d")).distinct().collect()} == {"2025-04-07"}


def test_weeks_with_many_parts_are_written_anew(spark, tmp_path):
    import datetime as dt

    from wearspark.operators.canonical import heart_rate_zones
    from wearspark.operators.daily import heart_rate_daily
    from wearspark.sources.samples import HEART_DAYS, SAMPLES, add_samples
    from wearspark.sources.weekly import NewVersion

    root, rows = str(tmp_path / "state"), []
    for second in range(5):  # made-up samples, one more in each run
        rows.append((1, f"2025-03-05 10:00:0{second}", 60 + second, "a"))
        tables = NewVersion(spark, root, WeeklyTables.latest(spark, root))
        add_samples(tables, heart_rate_zones(spark.createDataFrame(rows, "id long, time string, value long, export_name string")), most_parts=3)
        tables.commit()
    latest = WeeklyTables.latest(spark, root)
    assert len(latest.layout[SAMPLES]["weeks"]["2025-03-03"]) == 2
    assert same(latest.read(HEART_DAYS), heart_rate_daily(latest.read(SAMPLES)))
    assert [(r.date, r.measurements) for r in latest.read(HEART_DAYS).collect()] == [(dt.date(2025, 3, 5), 5)]


def test_counting_unreadable_times_parses_them_only_once(spark, tmp_path):
    rows = [(1, "2025-03-03 10:00:00", 70, "a"), (1, "no time", 71, "a")]
    spark.createDataFrame(rows, "id long, time string, value long, export_name string").write.parquet(str(tmp_path / "heart_rate_seconds.parquet"))
    data = ExportData(spark, str(tmp_path), count_unparsed=True)
    plan = data.samples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("M/d/yyyy h:mm:ss a") == 1
    assert data.samples.count() == 1 and data.unparsed["heart_rate_seconds"].get["rows"] == 1
