"""DuckDB statements of what the jobs return, used to test the Spark plans.

Each ``sql/<job>.sql`` file holds the job-specific part; ``sql/canonical.sql``
is the shared prelude that rebuilds the canonical tables from the raw export
tables, which are expected as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "canonical"

# Jobs whose result is the scored daily table.
SCORED_DAILY_JOBS = ["build_daily_table", "reload_or_rebuild"]


def compose(prelude: str, body: str) -> str:
    """One statement: the prelude's CTEs followed by the job's CTEs or its final SELECT."""
    starts_with_select = body.lstrip().upper().startswith("SELECT")
    return prelude.rstrip() + ("\n" if starts_with_select else ",\n") + body


def oracle_queries() -> dict[str, str]:
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.stem == PRELUDE:
            continue
        out[f.stem] = compose(prelude, f.read_text())
    scored = out["scored_daily"]
    for job in SCORED_DAILY_JOBS:
        out[job] = scored
    return out
