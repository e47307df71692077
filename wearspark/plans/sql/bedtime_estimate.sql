t AS (
    SELECT id, "date", CAST("date" AS TIMESTAMP) - to_minutes(total_time_in_bed - total_minutes_asleep) AS ts,
        total_time_in_bed - total_minutes_asleep AS gap
    FROM nights
)
SELECT id, "date", CASE WHEN gap IS NULL THEN NULL
    WHEN hour(ts) + minute(ts) / 60.0 < 20 THEN hour(ts) + minute(ts) / 60.0 + 24 ELSE hour(ts) + minute(ts) / 60.0 END
    AS bedtime_hour
FROM t
