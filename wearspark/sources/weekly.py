"""Sets of processed tables laid out by week, so that a date range reads only its own weeks.

A version names, for each table and week, the folders that hold its rows.  A new
version writes only the weeks that changed and names the earlier folders for all
others.  It comes into use as a whole when its small marker is written, so readers
never see half of an update and a stopped run leaves the earlier version in use.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearspark.session import list_children
from wearspark.sources import processed


def week_of(day) -> F.Column:
    """The Monday of a date as yyyy-MM-dd."""
    return F.date_format(F.date_trunc("week", day), "yyyy-MM-dd")


def weeks_in(df: DataFrame) -> set[str]:
    """The weeks that a table has rows of: as many values as the calendar has weeks, however many rows there are."""
    return {r.week for r in df.select(week_of("date").alias("week")).distinct().collect()}


def in_weeks(rows: DataFrame, by_day: bool = False) -> DataFrame:
    """Rows with their week, together in each task; rows that are dealt ``by_day`` stay in their tasks."""
    weekly = rows.withColumn("week", F.date_sub("date", F.weekday("date")))
    return weekly.sortWithinPartitions("week") if by_day else weekly.hint("rebalance", "week").sortWithinPartitions("week", "id", "date")


class WeeklyTables:
    """The tables of one version; each has a ``date`` column."""

    def __init__(self, spark: SparkSession, root: str, layout: dict | None = None):
        self.spark = spark
        self.root = root
        #: table -> {"schema": ..., "weeks": {week: [version, ...]}}
        self.layout = layout or {}

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> WeeklyTables | None:
        """The newest complete version under ``root``, if there is one."""
        version = processed.latest_version(spark, root)
        layout = version and processed.committed_layout(spark, root, version)
        return cls(spark, root, json.loads(layout)) if layout else None

    def read(self, table: str, weeks: set[str] | None = None, start=None, end=None) -> DataFrame:
        """A table, or only the given weeks of it, or those that overlap an inclusive date range."""
        held = self.layout[table]
        if start is not None:
            day = date.fromisoformat(str(start)[:10])
            start = str(day - timedelta(days=day.weekday()))
        wanted = [week for week in sorted(held["weeks"])
                  if (weeks is None or week in weeks) and (start is None or week >= start) and (end is None or week <= str(end)[:10])]
        schema = T.StructType.fromJson(held["schema"])
        paths = [f"{processed.version_path(self.root, version, table)}/week={week}" for week in wanted for version in held["weeks"][week]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


class NewVersion(WeeklyTables):
    """A version being written on top of another; ``commit`` brings it into use."""

    def __init__(self, spark: SparkSession, root: str, before: WeeklyTables | None = None):
        super().__init__(spark, root, {t: {**held, "weeks": dict(held["weeks"])} for t, held in before.layout.items()} if before else {})
        self.version = processed.new_version_id()

    def write(self, table: str, rows: DataFrame, replaced: set[str] | None = None, by_day: bool = False) -> DataFrame:
        """Write a table and read it back.

        ``replaced`` names the weeks whose earlier rows go; all other weeks keep theirs and get
        ``rows`` in addition.  Without it the whole table is replaced.  Rows that are dealt and sorted ``by_day``
        and user already are written as they lie, without another shuffle.
        """
        path = processed.version_path(self.root, self.version, table)
        in_weeks(rows, by_day).write.mode("errorifexists").partitionBy("week").parquet(path)
        written = [name.removeprefix("week=") for name in list_children(self.spark, path) if name.startswith("week=")]
        held = {} if replaced is None or table not in self.layout else self.layout[table]["weeks"]
        kept = {week: versions for week, versions in held.items() if week not in replaced}
        for week in written:
            kept[week] = [*kept.get(week, []), self.version]
        self.layout[table] = {"schema": json.loads(rows.schema.json()), "weeks": kept}
        return self.read(table)

    def commit(self, stats: dict | None = None) -> None:
        processed.commit(self.spark, self.root, self.version, sorted(self.layout), stats, json.dumps(self.layout))
