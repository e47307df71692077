SELECT id, avg(total_minutes_asleep) / 60.0 AS avg_hours_asleep, avg(total_time_in_bed) / 60.0 AS avg_hours_in_bed,
    100.0 * avg(sleep_efficiency) AS avg_efficiency_pct, 100.0 * min(sleep_efficiency) AS min_efficiency_pct,
    100.0 * max(sleep_efficiency) AS max_efficiency_pct,
    100.0 * count(*) FILTER (WHERE total_minutes_asleep / 60.0 >= 7 AND total_minutes_asleep / 60.0 <= 9) / count(*)
        AS pct_nights_7_9,
    count(*) AS nights
FROM nights GROUP BY id
