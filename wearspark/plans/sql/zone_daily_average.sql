b AS (
    SELECT id, 'Rest' AS zone, coalesce(time_in_rest_zone, 0) / 60.0 AS minutes FROM hr_daily
    UNION ALL SELECT id, 'Fat Burn', coalesce(time_in_fat_burn_zone, 0) / 60.0 FROM hr_daily
    UNION ALL SELECT id, 'Cardio', coalesce(time_in_cardio_zone, 0) / 60.0 FROM hr_daily
    UNION ALL SELECT id, 'Peak', coalesce(time_in_peak_zone, 0) / 60.0 FROM hr_daily
)
SELECT id, zone, avg(minutes) AS avg_minutes, count(*) AS days FROM b GROUP BY id, zone
