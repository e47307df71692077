SELECT id, count(*) FILTER (WHERE steps >= 10000) AS goal_days, count(*) AS total_days,
    100.0 * count(*) FILTER (WHERE steps >= 10000) / count(*) AS pct
FROM activity GROUP BY id
