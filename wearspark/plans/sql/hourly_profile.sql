SELECT id, CAST("hour" AS INT) AS "hour", avg(step_total) AS mean_steps, stddev_samp(step_total) AS std_steps,
    count(step_total) AS hours_count, avg(step_total) > 500 AS is_active
FROM hourly_steps_canonical WHERE step_total IS NOT NULL GROUP BY id, "hour"
