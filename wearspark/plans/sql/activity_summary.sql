SELECT a.id,
    CAST(trunc(avg(a.steps)) AS BIGINT) AS avg_steps, max(a.steps) AS max_steps, CAST(sum(a.steps) AS BIGINT) AS total_steps,
    CAST(trunc(avg(a.calories)) AS BIGINT) AS avg_calories, max(a.calories) AS max_calories,
    CAST(sum(a.calories) AS BIGINT) AS total_calories,
    round_even(avg(a.total_distance) * 100, 0) / 100 AS avg_distance,
    round_even(max(a.total_distance) * 100, 0) / 100 AS max_distance,
    round_even(sum(a.total_distance) * 100, 0) / 100 AS total_distance,
    CAST(trunc(avg(a.very_active_minutes + a.fairly_active_minutes + a.lightly_active_minutes)) AS BIGINT) AS avg_active_minutes,
    CAST(trunc(avg(a.very_active_minutes)) AS BIGINT) AS avg_very_active_minutes,
    CAST(trunc(avg(a.fairly_active_minutes)) AS BIGINT) AS avg_fairly_active_minutes,
    CAST(trunc(avg(a.lightly_active_minutes)) AS BIGINT) AS avg_lightly_active_minutes,
    round_even(100.0 * count(*) FILTER (WHERE a.steps >= 10000) / count(*) * 10, 0) / 10 AS pct_days_10k_steps,
    round_even(100.0 * count(*) FILTER (WHERE a.very_active_minutes + a.fairly_active_minutes >= 30) / count(*) * 10, 0) / 10
        AS pct_days_30_mvpa,
    round_even(avg(s.health_score) * 10, 0) / 10 AS avg_health_score,
    round_even(max(s.health_score) * 10, 0) / 10 AS max_health_score,
    round_even(min(s.health_score) * 10, 0) / 10 AS min_health_score,
    min(a."date") AS first_date, max(a."date") AS last_date, count(DISTINCT a."date") AS days
FROM activity a LEFT JOIN scored_all s ON a.id = s.id AND a."date" = s."date"
GROUP BY a.id
