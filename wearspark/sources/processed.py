"""Processed tables on shared storage: versioned writes with a commit marker.

A job writes a new version folder and, only after every table of the version
is written, a small commit marker.  Readers take the newest committed version,
so a run stopped half-way (a lost driver, a killed job) leaves no marker and
is simply ignored; the next start rebuilds.  Nothing is deleted: replacing a
table means committing a newer version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wearspark.session import list_children, path_exists

COMMITS = "_commits"
DATA = "data"


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def new_version_id() -> str:
    """Version ids sort by creation time, with a random suffix against collisions."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = _join(root, DATA, version)
    return _join(base, table) if table else base


def commit(spark: SparkSession, root: str, version: str, tables: list[str], stats: dict | None = None,
           layout: str | None = None) -> None:
    """Write the commit marker of a version: one small JSON record listing its tables, and where their files are."""
    schema = T.StructType([
        T.StructField("version", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("stats", T.MapType(T.StringType(), T.LongType())),
        T.StructField("layout", T.StringType()),
    ])
    marker = spark.createDataFrame([(version, tables, stats or {}, layout)], schema)
    marker.coalesce(1).write.mode("errorifexists").json(_join(root, COMMITS, version))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions whose commit marker finished writing, oldest first."""
    out = []
    for v in list_children(spark, _join(root, COMMITS)):
        if path_exists(spark, _join(root, COMMITS, v, "_SUCCESS")):
            out.append(v)
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def committed_layout(spark: SparkSession, root: str, version: str) -> str | None:
    """Where the files of a committed version are, as given to ``commit``."""
    return spark.read.schema("layout string").json(_join(root, COMMITS, version)).first().layout


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], stats: dict | None = None,
                  fmt: str = "parquet") -> str:
    """Write every table into a new version folder, then commit it; returns the version id."""
    version = new_version_id()
    for name, df in tables.items():
        df.write.mode("errorifexists").format(fmt).save(version_path(root, version, name))
    commit(spark, root, version, list(tables), stats)
    return version


def read_table(spark: SparkSession, root: str, version: str, table: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(root, version, table))
