SELECT id, avg(avg_heart_rate) AS mean_avg, avg(min_heart_rate) AS mean_min, avg(max_heart_rate) AS mean_max,
    avg(coalesce(resting_heart_rate, CAST(min_heart_rate AS DOUBLE))) AS mean_resting, count(*) AS days
FROM hr_daily GROUP BY id
