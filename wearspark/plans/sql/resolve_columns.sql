SELECT id, "date", steps, total_distance, very_active_minutes, fairly_active_minutes,
    lightly_active_minutes, sedentary_minutes, calories, export_name
FROM activity_resolved
