"""Each job with a DuckDB statement returns the same rows as that statement.

The statements rebuild every canonical table independently (a lookup join on
parsed time strings and ``row_number`` de-duplication), so agreement checks
the Spark plans end to end, on a scale sample and on the sample with odd rows
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from compare import compare, duckdb_connection
from wearspark.plans import ingest, jobs
from wearspark.plans.oracle import oracle_queries

QUERIES = oracle_queries()

# Jobs that write outputs are compared through their pure counterpart.
PURE = {"build_daily_table": "scored_daily", "reload_or_rebuild": "scored_daily"}


def job(name):
    name = PURE.get(name, name)
    return getattr(jobs, name, None) or getattr(ingest, name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql_on_scale_sample(spark, sf01, name):
    ok, msg = compare(job(name)(spark, sf01), duckdb_connection(sf01), QUERIES[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    ok, msg = compare(job(name)(spark, odd), duckdb_connection(odd), QUERIES[name])
    assert ok, msg
