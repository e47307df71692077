long AS (
    SELECT id, CAST(isodow("date") - 1 AS INT) AS weekday, m.metric, m.value FROM activity,
    LATERAL (VALUES ('steps', CAST(steps AS DOUBLE)), ('total_distance', total_distance),
        ('very_active_minutes', CAST(very_active_minutes AS DOUBLE)), ('fairly_active_minutes', CAST(fairly_active_minutes AS DOUBLE)),
        ('lightly_active_minutes', CAST(lightly_active_minutes AS DOUBLE)), ('sedentary_minutes', CAST(sedentary_minutes AS DOUBLE)),
        ('calories', CAST(calories AS DOUBLE))) m(metric, value)
)
SELECT id, weekday, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday + 1] AS day_name,
    metric, avg(value) AS mean, quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, min(value) AS min,
    max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY id, weekday, metric
