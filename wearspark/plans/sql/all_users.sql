SELECT DISTINCT id FROM (
    SELECT id FROM daily_activity UNION ALL SELECT id FROM sleep_log UNION ALL SELECT id FROM heart_rate_seconds
    UNION ALL SELECT id FROM weight_log UNION ALL SELECT id FROM hourly_steps UNION ALL SELECT id FROM hourly_calories
    UNION ALL SELECT id FROM hourly_intensities UNION ALL SELECT id FROM user_profiles UNION ALL SELECT id FROM goal_files
    UNION ALL SELECT id FROM goal_edits
) WHERE id IS NOT NULL ORDER BY id
