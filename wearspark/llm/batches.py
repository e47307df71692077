"""Python work on Arrow batches that stays small beside the JVM of an executor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches; what Arrow kept for itself is given back at the end."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


_REMEMBERED: dict[str, Any] = {}


def remembered(key: str, build: Callable[[], Any]) -> Any:
    """What this Python worker remembers under a key, built on first use.

    A worker outlives its tasks but holds one such thing at a time, so the tables of
    one job don't weigh on the next.
    """
    if key not in _REMEMBERED:
        _REMEMBERED.clear()
        _REMEMBERED[key] = build()
    return _REMEMBERED[key]


def add_column(table: DataFrame, source: str, out: str, kind: DataType, compute: Callable[[list], list]) -> DataFrame:
    """Add or replace a column computed from the values of another, some thousand rows at a time."""
    kept = [f for f in table.schema if f.name != out]
    schema = StructType([*kept, StructField(out, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in small_batches(batches):
            values = pa.array(compute(batch[source].to_pylist()), to_arrow_type(kind))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), values], [*(f.name for f in kept), out])

    return table.mapInArrow(run, schema)
