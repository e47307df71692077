"""Heart-rate samples and their daily summary in weekly tables, kept up to date together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearspark.operators import daily
from wearspark.session import written_once
from wearspark.sources.weekly import NewVersion, weeks_in

SAMPLES, HEART_DAYS = "heart_rate_zones", "heart_rate_daily"
KEY = ["id", "time", "value"]


def add_samples(tables: NewVersion, samples: DataFrame, most_parts: int = 16) -> tuple[set[str], DataFrame | None]:
    """Add the canonical samples that the tables don't have yet and summarise the user-days they touch again.

    Only the weeks of the new samples are read.  A week that has been added to
    ``most_parts`` times is written anew as one part.  Returns the changed weeks and the new
    summaries, None if all samples were known.
    """
    samples = written_once(samples)
    weeks = weeks_in(samples)
    known = SAMPLES in tables.layout
    if known:
        stored = tables.read(SAMPLES, weeks)
        samples = written_once(samples.join(stored.select(*KEY), KEY, "left_anti").select(*samples.columns))
        weeks = weeks_in(samples)
    if known and not weeks:
        return weeks, None
    full = {week for week in weeks if known and len(tables.layout[SAMPLES]["weeks"].get(week, [])) >= most_parts}
    added = samples.unionByName(tables.read(SAMPLES, full)) if full else samples
    earlier = tables.read(HEART_DAYS, weeks) if known else None
    tables.write(SAMPLES, added, full)
    days = samples.select("id", "date").distinct()
    again = written_once(daily.heart_rate_daily(tables.read(SAMPLES, weeks).join(days, ["id", "date"], "left_semi")))
    rest = again if earlier is None else earlier.join(days, ["id", "date"], "left_anti").unionByName(again)
    tables.write(HEART_DAYS, rest, weeks)
    return weeks, again
