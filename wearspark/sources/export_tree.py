"""CSV export files, each read by its own header.

Tracker apps deliver folders, at any depth, of files such as
``dailyActivity_merged.csv``.  The columns of a table differ in order and spelling
between app versions, so files are grouped by header and each group is read with its
own.  Headers are matched by name, ignoring case, spaces and underscores, so
``TotalSteps`` and ``total_steps`` both land in the declared ``total_steps``.
"""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.session import first_line, list_files
from wearspark.sources.tables import RAW_SCHEMAS, RAW_TIME_COLUMNS

log = logging.getLogger(__name__)

#: File names of each table kind in an export folder; a later one is read only in folders without the earlier.
EXPORT_FILE_PATTERNS = {
    "daily_activity": ["dailyActivity_merged*.csv"],
    "sleep_log": ["sleepDay_merged*.csv", "minuteSleep_merged*.csv"],
    "heart_rate_seconds": ["heartrate_seconds_merged*.csv"],
    "weight_log": ["weightLogInfo_merged*.csv"],
    "hourly_steps": ["hourlySteps_merged*.csv"],
    "hourly_calories": ["hourlyCalories_merged*.csv"],
    "hourly_intensities": ["hourlyIntensities_merged*.csv"],
}

#: Other names that files use for a declared column.
OTHER_NAMES = {"activity_date": "activityday"}

#: Columns without which a file is of no use, besides the user's id and the time.
NEEDED = {"sleep_log": ["total_minutes_asleep"]}

#: A header line: one of its fields is the id column.
HEADER_LINE = r'(?i)(^|,)[\ufeff"\s]*id["\s]*(,|$)'


def _plain(name: str) -> str:
    return re.sub("[\\s_\ufeff]", "", name).lower()


def headers(spark: SparkSession, path: str, pattern: str | None = None) -> dict[str, tuple[str, ...]]:
    """The header of every CSV file at or under ``path``, by file; files without one are left out with a warning.

    Only the first line of each file is read, several files at a time.
    """
    files = [file for file in list_files(spark, path) if fnmatch(file.rpartition("/")[2], pattern or "*")]
    with ThreadPoolExecutor(16) as pool:
        lines = pool.map(lambda file: first_line(spark, file), files)
        out = {}
        for file, line in zip(files, lines, strict=True):
            if re.search(HEADER_LINE, line):
                out[file] = tuple(_plain(name) for name in next(csv.reader([line])))
            else:
                log.warning("skipped %s: it has no header with an id column", file)
    return out


def read_by_header(spark: SparkSession, files: dict[str, tuple[str, ...]], table: str) -> DataFrame | None:
    """Rows of the files with the table's declared columns, and ``_file``, the file of each row.

    Cells are converted with ``try_cast``; a column that a file lacks is NULL there.
    Files without the table's key columns are skipped with a warning.  None if no file is left.
    """
    schema = RAW_SCHEMAS[table]
    needed = [RAW_TIME_COLUMNS.get(table, "id"), *NEEDED.get(table, [])]
    alike = defaultdict(list)
    for file, header in files.items():
        missing = [c for c in needed if _place(header, c) is None]
        if missing:
            log.warning("skipped %s: it lacks the columns %s of %s", file, ", ".join(missing), table)
        else:
            alike[header].append(file)
    out = None
    for header, same in sorted(alike.items()):
        names = ", ".join(f"c{i} string" for i in range(len(header)))
        raw = spark.read.option("header", True).schema(names).csv([_literal(file) for file in sorted(same)])
        columns = []
        for field in schema.fields:
            place = _place(header, field.name)
            value = F.lit(None).cast(field.dataType) if place is None else F.col(f"c{place}").try_cast(field.dataType)
            columns.append(value.alias(field.name))
        part = raw.select(*columns, F.col("_metadata.file_path").alias("_file"))
        out = part if out is None else out.unionByName(part)
    return out


def read_export_tree(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """One table kind from every export folder under ``root``, with ``export_name`` set to the file's folder.

    None if no folder has a usable file of that kind.
    """
    files: dict[str, tuple[str, ...]] = {}
    for pattern in EXPORT_FILE_PATTERNS.get(table, []):
        taken = {file.rpartition("/")[0] for file in files}
        more = headers(spark, root, pattern)
        files |= {file: header for file, header in more.items() if file.rpartition("/")[0] not in taken}
    rows = read_by_header(spark, files, table)
    if rows is None:
        return None
    folder = F.regexp_extract(F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))), r"^(.*)/[^/]*$", 1)
    inside = re.sub(r"^\w+:/*", "/", root.rstrip("/"))
    relative = F.regexp_replace(folder, r"^.*?" + re.escape(inside) + "/?", "")
    return rows.withColumn("export_name", relative).drop("_file")


def _place(header: tuple[str, ...], column: str) -> int | None:
    for name in (_plain(column), OTHER_NAMES.get(column)):
        if name in header:
            return header.index(name)
    return None


def _literal(path: str) -> str:
    """The path with its glob characters escaped."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
