"""A lazy catalog of the raw and canonical tables of one export folder.

Each property builds a DataFrame plan once per catalog; nothing is computed
until a job runs an action.  Jobs that use the same canonical table twice
share one plan, and Spark reuses the identical exchange between them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wearspark.operators import canonical, daily
from wearspark.functions.core import parsed_name, with_parsed_time
from wearspark.sources import export_tree
from wearspark.sources.tables import HOURLY_VALUE_COLUMNS, RAW_SCHEMAS, RAW_TIME_COLUMNS, read_export, table_path


class ExportData:
    """Raw export tables under ``data_dir`` and the canonical tables derived from them.

    ``fmt`` says how the exports are stored: ``parquet`` (``<table>.parquet``), ``csv``
    (``<table>.csv``, a file or a folder of files) or ``tree`` (folders of files as a
    tracker app delivers them).  A table that is absent has no rows.  ``exports`` is a
    condition on ``export_name`` that leaves out the other exports.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", count_unparsed: bool = False,
                 exports: Column | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.count_unparsed = count_unparsed
        self.exports = exports
        self.unparsed: dict[str, Observation] = {}
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise ValueError(f"unknown export table: {name}")
        if name not in self._raw:
            found = self._read(name)
            df = self.spark.createDataFrame([], RAW_SCHEMAS[name]) if found is None else found
            if self.exports is not None and name in RAW_TIME_COLUMNS:
                df = df.where(self.exports)
            if found is not None and self.count_unparsed and name in RAW_TIME_COLUMNS:
                # counted while the first job that reads the table runs; no extra pass, and no second parse later
                obs = Observation(f"unparsed_{name}")
                time = RAW_TIME_COLUMNS[name]
                df = with_parsed_time(df, time, parsed_name(time)).observe(obs, F.count_if(F.col(parsed_name(time)).isNull()).alias("rows"))
                self.unparsed[name] = obs
            self._raw[name] = df
        return self._raw[name]

    def _read(self, name: str) -> DataFrame | None:
        if self.fmt == "parquet":
            return read_export(self.spark, self.data_dir, name)
        if self.fmt == "csv":
            files = export_tree.headers(self.spark, table_path(self.data_dir, name, "csv"))
            rows = export_tree.read_by_header(self.spark, files, name)
            return None if rows is None else rows.drop("_file")
        if self.fmt == "tree":
            return export_tree.read_export_tree(self.spark, self.data_dir, name)
        raise ValueError(f"unsupported export format: {self.fmt}")

    @cached_property
    def activity(self) -> DataFrame:
        """Canonical activity days."""
        return canonical.activity_features(self.raw("daily_activity"))

    @cached_property
    def nights(self) -> DataFrame:
        """Canonical nights."""
        return canonical.sleep_features(self.raw("sleep_log"))

    @cached_property
    def samples(self) -> DataFrame:
        """Canonical heart-rate samples."""
        return canonical.heart_rate_zones(self.raw("heart_rate_seconds"))

    @cached_property
    def weigh_ins(self) -> DataFrame:
        """Canonical weigh-ins."""
        return canonical.weight_features(self.raw("weight_log"))

    @cached_property
    def weights(self) -> DataFrame:
        """Canonical weigh-ins that carry a weight."""
        return self.weigh_ins.where("weight_kg IS NOT NULL")

    def hourly(self, name: str) -> DataFrame:
        return canonical.canonical_hourly(self.raw(name), HOURLY_VALUE_COLUMNS[name])

    @cached_property
    def hourly_steps(self) -> DataFrame:
        """Canonical hourly steps."""
        return self.hourly("hourly_steps")

    @cached_property
    def hr_daily(self) -> DataFrame:
        """Daily heart-rate summary per user."""
        return daily.heart_rate_daily(self.samples)

    @cached_property
    def merged(self) -> DataFrame:
        """Activity days joined with sleep, weight and heart rate."""
        return daily.merge_daily(self.activity, self.nights, self.weigh_ins, self.hr_daily)

    @cached_property
    def scored(self) -> DataFrame:
        """The scored daily table."""
        return daily.scored_daily(self.merged)

    @cached_property
    def merged_scored(self) -> DataFrame:
        """Merged columns, zone counts included, plus the five scores."""
        return self.merged.select(*daily.MERGED_COLUMNS, *daily.score_columns())
