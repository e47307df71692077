SELECT id, "date", 'Rest' AS zone, coalesce(time_in_rest_zone, 0) / 60.0 AS minutes FROM hr_daily
UNION ALL SELECT id, "date", 'Fat Burn', coalesce(time_in_fat_burn_zone, 0) / 60.0 FROM hr_daily
UNION ALL SELECT id, "date", 'Cardio', coalesce(time_in_cardio_zone, 0) / 60.0 FROM hr_daily
UNION ALL SELECT id, "date", 'Peak', coalesce(time_in_peak_zone, 0) / 60.0 FROM hr_daily
