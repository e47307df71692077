SELECT id, "date", coalesce(steps, 0) AS steps, coalesce(total_distance, 0.0) AS total_distance,
    coalesce(very_active_minutes, 0) AS very_active_minutes, coalesce(fairly_active_minutes, 0) AS fairly_active_minutes,
    coalesce(lightly_active_minutes, 0) AS lightly_active_minutes, coalesce(sedentary_minutes, 0) AS sedentary_minutes,
    coalesce(calories, 0) AS calories, coalesce(total_minutes_asleep, 0) AS total_minutes_asleep,
    coalesce(total_time_in_bed, 0) AS total_time_in_bed, coalesce(sleep_efficiency, 0.0) AS sleep_efficiency,
    coalesce(weight_kg, 0.0) AS weight_kg, coalesce(bmi, 0.0) AS bmi, coalesce(avg_heart_rate, 0.0) AS avg_heart_rate,
    coalesce(min_heart_rate, 0) AS min_heart_rate, coalesce(max_heart_rate, 0) AS max_heart_rate,
    coalesce(resting_heart_rate, 0.0) AS resting_heart_rate, coalesce(time_in_rest_zone, 0) AS time_in_rest_zone,
    coalesce(time_in_fat_burn_zone, 0) AS time_in_fat_burn_zone, coalesce(time_in_cardio_zone, 0) AS time_in_cardio_zone,
    coalesce(time_in_peak_zone, 0) AS time_in_peak_zone, coalesce(measurements, 0) AS measurements
FROM merged
