"""Compare a Spark DataFrame with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

EXPORT_TABLES = [
    "daily_activity", "sleep_log", "heart_rate_seconds", "weight_log", "hourly_steps", "hourly_calories",
    "hourly_intensities", "user_profiles", "goal_files", "goal_edits",
]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> tuple[bool, str]:
    rel = con.sql(sql)
    duck_cols = [c.lower() for c in rel.columns]
    spark_cols = [c.lower() for c in spark_df.columns]
    if duck_cols != spark_cols:
        return False, f"columns differ: spark={spark_cols} duckdb={duck_cols}"
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(rel.fetchall(), digits)
    if len(got) != len(want):
        return False, f"row counts differ: spark={len(got)} duckdb={len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    if diffs:
        return False, f"{len(diffs)} rows differ, first: spark={diffs[0][0]} duckdb={diffs[0][1]}"
    return True, "ok"
