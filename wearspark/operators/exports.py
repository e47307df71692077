"""What raw exports hold, before anything is built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.functions import parse_raw_time


def audit_table(raw: DataFrame, table: str, time_column: str) -> DataFrame:
    """One row per export of a raw table: rows, repeats, unreadable times, users, days and overlap with other exports.

    Equal rows are counted together before anything else, then rows of one user-day, so
    neither an export nor a user with very many rows gathers in one task.
    """
    lines = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    days = lines.groupBy("export_name", "id", F.to_date(parse_raw_time(time_column)).alias("date")).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("lines"))
    exports_of_day = F.count("*").over(Window.partitionBy("id", "date"))
    dated = F.col("date").isNotNull()
    return days.withColumn("shared", dated & (exports_of_day > 1)).groupBy("export_name").agg(
        F.sum("rows").alias("row_count"), (F.sum("rows") - F.sum("lines")).alias("repeated_rows"),
        F.sum(F.when(dated, 0).otherwise(F.col("rows"))).alias("unparsed_times"),
        F.count_distinct("id").alias("users"), F.count_if(dated).alias("user_days"), F.count_if("shared").alias("shared_user_days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    ).select(F.lit(table).alias("table_name"), "*")


def unreadable_rows(raw: DataFrame, table: str, time_column: str) -> DataFrame:
    """Rows of a raw table whose time can't be read: table, export, user and the whole row as JSON."""
    return raw.where(parse_raw_time(time_column).isNull()).select(
        F.lit(table).alias("table_name"), "export_name", "id",
        F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}).alias("row"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
