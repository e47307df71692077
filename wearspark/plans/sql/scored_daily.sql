SELECT id, "date", steps, total_distance, very_active_minutes, fairly_active_minutes, lightly_active_minutes,
    sedentary_minutes, calories, total_minutes_asleep, total_time_in_bed, sleep_efficiency, weight_kg, bmi,
    avg_heart_rate, min_heart_rate, max_heart_rate, resting_heart_rate, measurements,
    steps_score, activity_score, sleep_score, heart_rate_score, health_score
FROM scored_all
