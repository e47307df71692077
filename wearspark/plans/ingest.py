"""Ingest jobs: build, reload, upsert and export the processed tables.

``build_daily_table`` is the whole ingest: it parses and de-duplicates every
export table, builds the scored daily table, writes all processed tables
as one committed version and returns the daily table read back from storage.
``bring_up_to_date`` works later exports into them.
``reload_or_rebuild`` serves the newest committed version or builds one.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearspark.operators import canonical, daily
from wearspark.plans.catalog import ExportData
from wearspark.session import work_dir, written_once
from wearspark.sources import goals as goal_docs
from wearspark.sources import processed
from wearspark.sources.samples import HEART_DAYS, SAMPLES, add_samples
from wearspark.sources.tables import HOURLY_VALUE_COLUMNS, INITIAL_ARCHIVE
from wearspark.sources.weekly import NewVersion, WeeklyTables, week_of, weeks_in

L, D, S = T.LongType(), T.DoubleType(), T.StringType()

# Declared schema of the scored daily table, used when it is read back from CSV.
SCORED_DAILY_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("id", L), ("date", T.DateType()), ("steps", L), ("total_distance", D), ("very_active_minutes", L),
        ("fairly_active_minutes", L), ("lightly_active_minutes", L), ("sedentary_minutes", L), ("calories", L),
        ("total_minutes_asleep", L), ("total_time_in_bed", L), ("sleep_efficiency", D), ("weight_kg", D),
        ("bmi", D), ("avg_heart_rate", D), ("min_heart_rate", L), ("max_heart_rate", L),
        ("resting_heart_rate", D), ("measurements", L), ("steps_score", D), ("activity_score", D),
        ("sleep_score", D), ("heart_rate_score", D), ("health_score", D),
    ]
])

DAILY_TABLE = "daily"
HOURLY_TABLES = ["hourly_steps", "hourly_calories", "hourly_intensities"]


def default_output_root(spark: SparkSession, data_dir: str, purpose: str = "processed") -> str:
    """A stable folder under the session's shared work folder for one export folder's outputs."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode() if "://" not in data_dir else data_dir.encode())
    return "/".join([work_dir(spark).rstrip("/"), f"wearspark-{purpose}-{tag.hexdigest()[:12]}"])


@dataclass(frozen=True)
class TableRule:
    """How a processed table comes from its raw export table.

    ``newest`` picks one row a key.  It can be applied again to its own results together with
    newer rows, which is how a stored table is brought up to date without the old exports.
    """

    name: str
    raw: str
    read: Callable[[DataFrame], DataFrame]
    newest: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    kept_in: str  # the table that stores the results of ``newest``


def _hourly_rule(name: str) -> TableRule:
    values = HOURLY_VALUE_COLUMNS[name]
    return TableRule(name, name, lambda raw: canonical.canonical_hourly(raw, values),
                     lambda rows: canonical.newest_hours(rows, values), lambda rows: rows, name)


TABLE_RULES = [
    TableRule("activity_features", "daily_activity", lambda raw: canonical.resolve_columns(raw).where("date IS NOT NULL"),
              canonical.newest_days, canonical.activity_ratios, "activity_features"),
    TableRule("sleep_features", "sleep_log", canonical.parsed_nights, canonical.newest_nights, canonical.sleep_efficiency,
              "newest_nights"),
    TableRule("weight_features", "weight_log", canonical.parsed_weigh_ins, canonical.newest_weigh_ins, canonical.both_units,
              "newest_weigh_ins"),
    *[_hourly_rule(name) for name in HOURLY_TABLES],
]


def build_daily_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      fmt: str = "parquet", exports: Column | None = None) -> DataFrame:
    """Build and commit all processed tables; return the scored daily table as written.

    ``fmt`` names the storage of the exports and ``exports`` a condition on them, as in ``ExportData``.

    Tables are written in dependency order and each later table is built
    from the ones already written, so every step (the heart-rate parse above
    all) runs once and no plan carries the whole ingest lineage.
    """
    root = out_dir or default_output_root(spark, data_dir)
    d = ExportData(spark, data_dir, fmt, count_unparsed=True, exports=exports)
    tables = NewVersion(spark, root)
    for rule in TABLE_RULES:
        rows = rule.read(d.raw(rule.raw))
        if rule.kept_in != rule.name:
            rows = tables.write(rule.kept_in, rule.newest(rows))
        elif rule.raw not in HOURLY_TABLES:
            rows = rule.newest(rows)
        tables.write(rule.name, rule.finish(rows))
    samples = tables.write(SAMPLES, d.samples, by_day=True)
    tables.write(HEART_DAYS, daily.heart_rate_daily(samples))
    scored = tables.write(DAILY_TABLE, _scored_days(tables))
    tables.commit({name: _observed_rows(observation) for name, observation in d.unparsed.items()})
    return scored


def _observed_rows(observation: Observation) -> int:
    """The observed count; Spark drops the observation from its plan, and so has none, where a table has no rows."""
    try:
        return int(observation.get["rows"])
    except Py4JJavaError:
        return 0


def _scored_days(tables: WeeklyTables, weeks: set[str] | None = None) -> DataFrame:
    parts = [tables.read(name, weeks) for name in ("activity_features", "sleep_features", "weight_features", HEART_DAYS)]
    return daily.scored_daily(daily.merge_daily(*parts))


def reload_or_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scored daily table of the newest complete processed version, building one if none exists."""
    return stored_tables(spark, data_dir, out_dir).read(DAILY_TABLE)


def stored_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> WeeklyTables:
    """All processed tables of the newest complete version, building one if none exists."""
    root = out_dir or default_output_root(spark, data_dir)
    tables = WeeklyTables.latest(spark, root)
    if tables is None:
        build_daily_table(spark, data_dir, root)
        tables = WeeklyTables.latest(spark, root)
    return tables


def _changed_weeks(before: DataFrame, after: DataFrame) -> set[str]:
    """The weeks in which two states of a table differ."""
    return weeks_in(before.exceptAll(after).select("date").union(after.exceptAll(before).select("date")))


def bring_up_to_date(spark: SparkSession, root: str, incoming: ExportData) -> DataFrame:
    """Work newly arrived exports into the processed tables under ``root``; return the daily table with ``change``.

    Only weeks that the new rows change are written, and of the samples only those not
    known yet.  ``change`` is ``new`` for a day that was absent before, ``updated`` if any column
    differs and ``unchanged`` otherwise.  The earlier state stays in use until everything is written.
    """
    before = WeeklyTables.latest(spark, root)
    tables = NewVersion(spark, root, before)
    touched: set[str] = set()
    for rule in TABLE_RULES:
        rows = written_once(rule.newest(rule.read(incoming.raw(rule.raw))))
        # a later export may move a weigh-in to another day, so these are compared as a whole
        weeks = None if rule.raw == "weight_log" else weeks_in(rows)
        stored = before.read(rule.kept_in, weeks).select(*rows.columns)
        merged = written_once(rule.newest(stored.unionByName(rows)))
        changed = _changed_weeks(stored, merged)
        if changed:
            part = merged.where(week_of("date").isin(sorted(changed)))
            if rule.kept_in != rule.name:
                tables.write(rule.kept_in, part, changed)
            tables.write(rule.name, rule.finish(part), changed)
            touched |= changed if rule.raw not in HOURLY_TABLES else set()

    touched |= add_samples(tables, incoming.samples)[0]
    if touched:
        tables.write(DAILY_TABLE, _scored_days(tables, touched), touched)
    if tables.layout != before.layout:
        tables.commit()

    after = tables.read(DAILY_TABLE)
    known = before.read(DAILY_TABLE).select("id", "date", F.struct(*after.columns).alias("_old"))
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_old").eqNullSafe(F.struct(*after.columns)), "unchanged").otherwise("updated")
    return after.join(known, ["id", "date"], "left").select(*after.columns, change.alias("change"))


def refresh_daily_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        initial_archive: str = INITIAL_ARCHIVE) -> DataFrame:
    """Bring the processed tables of the initial archive up to date with all later exports, and tell what changed.

    With ``out_dir``, a further run finds the tables there and works the exports in again, which changes nothing.
    """
    root = out_dir or f"{default_output_root(spark, data_dir, 'refreshed')}-{uuid.uuid4().hex[:12]}"
    if WeeklyTables.latest(spark, root) is None:
        build_daily_table(spark, data_dir, root, exports=F.col("export_name") == initial_archive)
    return bring_up_to_date(spark, root, ExportData(spark, data_dir, exports=F.col("export_name") != initial_archive))


def upsert_by_key(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` replace rows of ``current`` with the same key; other keys of both are kept.

    A union tagged with the side and one ``max`` over (side, row) per key: the
    reduction combines map-side, so a hot key never gathers in one task.
    """
    cols = current.columns
    payload = [c for c in cols if c not in keys]
    both = current.select(*cols, F.lit(0).alias("_side")).unionByName(incoming.select(*cols, F.lit(1).alias("_side")))
    best = both.groupBy(*keys).agg(F.max(F.struct("_side", *payload)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload]).select(*cols)


def merge_new_export(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                     initial_archive: str = INITIAL_ARCHIVE) -> DataFrame:
    """Upsert the newer exports into the stored activity table; re-applying them changes nothing.

    The stored table starts as the canonical days of ``initial_archive``; the
    new export is the canonical days of every other archive.  Each run commits
    the merged table as a new version and returns it.
    """
    root = table_dir or default_output_root(spark, data_dir, "activity")
    d = ExportData(spark, data_dir)
    raw = d.raw("daily_activity")
    incoming = canonical.activity_features(raw.where(F.col("export_name") != initial_archive))
    version = processed.latest_version(spark, root)
    if version is None:
        initial = canonical.activity_features(raw.where(F.col("export_name") == initial_archive))
        version = processed.write_version(spark, root, {"activity": initial})
    current = processed.read_table(spark, root, version, "activity")
    merged = upsert_by_key(current, incoming, ["id", "date"])
    new_version = processed.write_version(spark, root, {"activity": merged})
    return processed.read_table(spark, root, new_version, "activity")


def sink_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the scored daily table as CSV with a header to ``out_path``, replacing an earlier export.

    Returns one row: the folder and the number of data rows read back from it.
    """
    path = out_path or "/".join([default_output_root(spark, data_dir, "exports"), "scored_daily_csv"])
    scored = ExportData(spark, data_dir).scored
    (scored.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").csv(path))
    written = read_csv_export(spark, path).count()
    return spark.createDataFrame([(path, written)], "path string, rows_written bigint")


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported scored daily table back by header with its declared types."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCORED_DAILY_SCHEMA.fields])


def goals_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply saved goal edits to the stored documents and commit the goals table as a new version."""
    root = table_dir or default_output_root(spark, data_dir, "goals")
    d = ExportData(spark, data_dir)
    table = goal_docs.goals_upsert(d.raw("goal_files"), d.raw("goal_edits"))
    version = processed.write_version(spark, root, {"goals": table})
    return processed.read_table(spark, root, version, "goals")
