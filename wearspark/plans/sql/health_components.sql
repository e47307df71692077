l AS (SELECT * FROM scored_all QUALIFY row_number() OVER (PARTITION BY id ORDER BY "date" DESC) = 1)
SELECT id, "date", 'steps' AS component, 1 AS component_order, steps_score AS score FROM l
UNION ALL SELECT id, "date", 'activity', 2, activity_score FROM l
UNION ALL SELECT id, "date", 'sleep', 3, sleep_score FROM l
UNION ALL SELECT id, "date", 'heart_rate', 4, heart_rate_score FROM l
UNION ALL SELECT id, "date", 'total', 5, health_score FROM l
