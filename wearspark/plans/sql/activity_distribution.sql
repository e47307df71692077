means AS (
    SELECT id, avg(very_active_minutes) AS v, avg(fairly_active_minutes) AS f, avg(lightly_active_minutes) AS l,
        avg(sedentary_minutes) AS s FROM activity GROUP BY id
),
long AS (
    SELECT id, 'Very Active' AS activity_type, v AS avg_minutes, v + f + l + s AS total FROM means
    UNION ALL SELECT id, 'Fairly Active', f, v + f + l + s FROM means
    UNION ALL SELECT id, 'Lightly Active', l, v + f + l + s FROM means
    UNION ALL SELECT id, 'Sedentary', s, v + f + l + s FROM means
)
SELECT id, activity_type, avg_minutes, CASE WHEN total <> 0 THEN avg_minutes / total END AS share FROM long
