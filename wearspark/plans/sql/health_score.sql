SELECT id, "date", steps_score, activity_score, sleep_score, heart_rate_score, health_score
FROM scored_all
