"""Models checked by planted structure and laws; writers checked by round trips and restarts.

Rows built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearspark.operators import  stats
from wearspark.operators.similarity import similar_users_topk
from wearspark.plans import ingest, jobs


def test_top_k_similar_users_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    z = rng.normal(size=(30, 7))
    z[3] = 1.0  # a user whose seven values are all equal has no similarity
    cols = [f"z_{m}" for m in stats.STANDARD_FEATURES]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(z)],
                               "id bigint, " + ", ".join(f"{c} double" for c in cols))
    got = similar_users_topk(df, k=5).toPandas()
    valid = [i for i in range(30) if i != 3]
    corr = np.corrcoef(z[valid])
    assert 3 not in set(got.id) and 3 not in set(got.other_id)
    for a, i in enumerate(valid):
        expected = sorted(((corr[a, b], valid[b]) for b in range(len(valid)) if b != a), key=lambda t: (-t[0], t[1]))
        rows = got[got.id == i].sort_values("rank")
        assert list(rows.other_id) == [o for _, o in expected[:5]]
        assert np.allclose(rows.similarity, [s for s, _ in expected[:5]])


def _z_scores(spark, z):
    cols = ", ".join(f"z_{m} double" for m in stats.STANDARD_FEATURES)
    return spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(z)], "id bigint, " + cols)


def test_top_k_similar_users_is_exact_with_many_users_and_shared_profiles(spark):
    rng = np.random.default_rng(11)
    z = rng.normal(size=(5000, 7))
    z[3000:4500] = z[0]  # a profile that nearly a third of all users share
    z[4500:4504] = z[1]
    got = similar_users_topk(_z_scores(spark, z), k=10, box_profiles=100, box_sample=2000).toPandas()
    assert (got.groupby("id").size() == 10).all() and got.id.nunique() == 5000
    assert not (got.id == got.other_id).any() and not got.duplicated(["id", "other_id"]).any()
    corr = np.corrcoef(z)
    np.fill_diagonal(corr, -2)
    tenth = np.sort(corr, axis=1)[:, -10]
    exact = corr[got.id, got.other_id]
    assert np.allclose(got.similarity, exact, atol=1e-12)
    assert (exact >= tenth[got.id] - 1e-12).all()


def test_top_k_similar_users_of_few_or_no_users(spark):
    z = np.random.default_rng(2).normal(size=(4, 7))
    got = similar_users_topk(_z_scores(spark, z)).toPandas()
    assert sorted(zip(got.id, got.other_id)) == [(a, b) for a in range(4) for b in range(4) if a != b]
    assert similar_users_topk(_z_scores(spark, z).where("id < 0")).count() == 0
    assert similar_users_topk(_z_scores(spark, z).where("id = 1")).count() == 0


def test_build_reload_and_restart_give_the_same_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "processed")
    built = ingest.build_daily_table(spark, sf001, out)
    reloaded = ingest.reload_or_rebuild(spark, sf001, out)
    again = ingest.reload_or_rebuild(spark, sf001, out)
    pure = jobs.scored_daily(spark, sf001)
    assert built.count() == pure.count()
    assert built.exceptAll(pure).count() == 0 and pure.exceptAll(built).count() == 0
    assert reloaded.exceptAll(again).count() == 0 and reloaded.exceptAll(pure).count() == 0
    assert dict(reloaded.dtypes)["date"] == "date" and dict(reloaded.dtypes)["measurements"] == "bigint"


def test_uncommitted_output_is_rebuilt(spark, sf001, tmp_path):
    out = str(tmp_path / "processed")
    jobs.scored_daily(spark, sf001).write.parquet(str(tmp_path / "processed" / "data" / "partial" / "daily"))
    rebuilt = ingest.reload_or_rebuild(spark, sf001, out)
    assert rebuilt.count() == jobs.scored_daily(spark, sf001).count()
    from wearspark.sources import processed
    assert processed.latest_version(spark, out) is not None


def test_merge_new_export_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "activity")
    first = ingest.merge_new_export(spark, sf001, table)
    second = ingest.merge_new_export(spark, sf001, table)
    whole = jobs.activity_features(spark, sf001)
    for a, b in [(first, whole), (whole, first), (first, second), (second, first)]:
        assert a.exceptAll(b).count() == 0


def test_csv_export_round_trips(spark, sf001, tmp_path):
    path = str(tmp_path / "export")
    r = ingest.sink_csv_export(spark, sf001, path).first()
    back = ingest.read_csv_export(spark, path)
    pure = jobs.scored_daily(spark, sf001)
    assert r.rows_written == pure.count()
    assert back.exceptAll(pure).count() == 0 and pure.exceptAll(back).count() == 0
    ingest.sink_csv_export(spark, sf001, path)
    assert ingest.read_csv_export(spark, path).count() == pure.count()


def test_stream_matches_batch_and_survives_restart(spark, sf001, tmp_path):
    state = str(tmp_path / "stream")
    first = jobs.heart_rate_daily_stream(spark, sf001, state)
    second = jobs.heart_rate_daily_stream(spark, sf001, state)
    batch = jobs.heart_rate_daily(spark, sf001)
    for a, b in [(first, batch), (batch, first), (second, batch), (batch, second)]:
        assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize("job", ["overview_report", "sleep_report", "weight_report"])
def test_reports_have_one_schema_and_respect_the_filter(spark, sf001, job):
    from wearspark.plans import reports

    full = getattr(reports, job)(spark, sf001)
    assert full.columns == reports.REPORT_COLUMNS
    some = getattr(reports, job)(spark, sf001, start_date="2025-04-01", end_date="2025-04-07")
    dated = some.where(F.col("date").isNotNull())
    assert dated.where((F.col("date") < "2025-04-01") | (F.col("date") > "2025-04-07")).count() == 0


def test_standardised_profiles_match_numpy(spark, sf01):
    days = jobs.activity_features(spark, sf01).toPandas()
    means = days.groupby("id")[stats.STANDARD_FEATURES].mean()
    expected = (means - means.mean()) / means.std(ddof=0)
    got = jobs.standardize_features(spark, sf01).toPandas().set_index("id").sort_index()
    for m in stats.STANDARD_FEATURES:
        assert np.allclose(got[f"z_{m}"].to_numpy(), expected.sort_index()[m].to_numpy(), equal_nan=True)


def test_export_tree_reads_every_folder_by_header(spark, sf001, tmp_path):
    from wearspark.sources.export_tree import read_export_tree
    from wearspark.sources.tables import read_export

    root = tmp_path / "exports"
    source = read_export(spark, sf001, "daily_activity")
    # CamelCase headers as the tracker writes them; the rows are copies of the sample table.
    camel = source.select(
        F.col("id").alias("Id"), F.col("activity_date").alias("ActivityDate"),
        F.col("total_steps").alias("TotalSteps"), F.col("steps").alias("Steps"),
        F.col("total_distance").alias("TotalDistance"),
        F.col("very_active_minutes").alias("VeryActiveMinutes"),
        F.col("fairly_active_minutes").alias("FairlyActiveMinutes"),
        F.col("lightly_active_minutes").alias("LightlyActiveMinutes"),
        F.col("sedentary_minutes").alias("SedentaryMinutes"), F.col("calories").alias("Calories"),
        "export_name")
    for name in ["archive_a", "nested/archive_b"]:
        part = camel.where(F.col("export_name") == "archive_2025-04-06") if name == "archive_a" else \
            camel.where(F.col("export_name") != "archive_2025-04-06")
        folder = root / name
        part.drop("export_name").coalesce(1).write.option("header", True).csv(str(folder / "tmp"))
        written = next((folder / "tmp").glob("part-*.csv"))
        written.rename(folder / "dailyActivity_merged.csv")
    back = read_export_tree(spark, str(root), "daily_activity")
    assert back.count() == source.count()
    assert {r.export_name for r in back.select("export_name").distinct().collect()} == {"archive_a", "nested/archive_b"}
    cols = [c for c in back.columns if c != "export_name"]
    assert back.select(cols).exceptAll(source.select(cols)).count() == 0


def test_csv_files_are_bound_by_their_own_headers_and_feed_the_daily_build(spark, tmp_path, caplog):
    # Made-up exports: other column order and step header in the second folder, no weight or
    # heart-rate files, and minute-level sleep without nightly columns.
    files = {
        "2025 a/dailyActivity_merged.csv": "Id,ActivityDate,TotalSteps,Calories\n1,3/5/2025,9000,2100\n",
        "b [new]/x/dailyActivity_merged.csv": "\ufeffId,ActivityDay,Calories,Steps\n1,3/6/2025,2200,8000\n2,3/6/2025,oops,7\n",
        "2025 a/sleepDay_merged.csv": "Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed\n"
                                      "1,3/5/2025 12:00:00 AM,1,400,420\n",
        "b [new]/x/minuteSleep_merged.csv": "Id,date,value,logId\n1,3/6/2025 2:00:00 AM,1,5\n",
    }
    for name, text in files.items():
        path = tmp_path / "tree" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    built = ingest.build_daily_table(spark, str(tmp_path / "tree"), str(tmp_path / "out"), fmt="tree")
    got = {(r.id, r.date.day): (r.steps, r.calories, r.total_minutes_asleep, r.weight_kg, r.avg_heart_rate)
           for r in built.collect()}
    assert got == {(1, 5): (9000, 2100, 400, None, None), (1, 6): (8000, 2200, None, None, None),
                   (2, 6): (7, None, None, None, None)}
    assert "minuteSleep_merged.csv" in caplog.text
    from wearspark.sources.export_tree import read_export_tree

    raw = read_export_tree(spark, str(tmp_path / "tree"), "daily_activity")
    assert {r.export_name for r in raw.collect()} == {"2025 a", "b [new]/x"}


def test_stream_counts_late_and_restyled_samples_once_across_restarts(spark, tmp_path):
    from wearspark.operators import canonical, daily
    from wearspark.sources.tables import RAW_SCHEMAS
    from wearspark.streaming.heart_rate import run_heart_rate_daily_stream

    schema = RAW_SCHEMAS["heart_rate_seconds"]
    source = tmp_path / "samples"
    state = str(tmp_path / "state")
    # Made-up samples: the second file is a late backlog for an earlier day plus a repeat of an
    # existing sample written in the other time style.
    first = [(1, "2025-03-05 10:00:00", 70, "a"), (1, "2025-03-05 10:00:05", 72, "a"), (2, "2025-03-05 09:00:00", 90, "a")]
    second = [(1, "3/5/2025 10:00:05 AM", 72, "b"), (1, "2025-03-01 08:00:00", 55, "b"), (2, "2025-03-05 09:00:01", 95, "b")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(source / "f1"))
    next((source / "f1").glob("part-*.parquet")).rename(source / "heart_rate_seconds_1.parquet")
    after_first = run_heart_rate_daily_stream(spark, str(source), state)
    assert {(r.id, r.measurements) for r in after_first.collect()} == {(1, 2), (2, 1)}
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(source / "f2"))
    next((source / "f2").glob("part-*.parquet")).rename(source / "heart_rate_seconds_2.parquet")
    after_second = run_heart_rate_daily_stream(spark, str(source), state)
    again = run_heart_rate_daily_stream(spark, str(source), state)
    batch = daily.heart_rate_daily(canonical.heart_rate_zones(spark.createDataFrame(first + second, schema)))
    for a, b in [(after_second, batch), (batch, after_second), (again, batch), (batch, again)]:
        assert a.exceptAll(b).count() == 0
    got = {(r.id, str(r.date)): r.measurements for r in after_second.collect()}
    assert got == {(1, "2025-03-05"): 2, (1, "2025-03-01"): 1, (2, "2025-03-05"): 2}


def test_ordered_outputs_keep_their_order(spark, sf001):
    users = [r.id for r in jobs.all_users(spark, sf001).collect()]
    assert users == sorted(users)
    by_day = [(r.id, r.weekday) for r in jobs.sleep_by_weekday(spark, sf001).collect()]
    assert by_day == sorted(by_day)
    intraday = [(r.id, r.time, r.value) for r in jobs.heart_rate_intraday(spark, sf001).collect()]
    assert intraday == sorted(intraday)
