hourly_calories_once AS (
    SELECT * FROM (
        SELECT h.id, t.parsed AS activity_hour, h.calories,
            row_number() OVER (PARTITION BY h.id, t.parsed ORDER BY h.export_name DESC NULLS LAST,
                h.calories DESC NULLS LAST) AS rn
        FROM hourly_calories h JOIN ts_lookup t ON h.activity_hour = t.raw WHERE t.parsed IS NOT NULL
    ) WHERE rn = 1
),
hourly_intensities_once AS (
    SELECT * FROM (
        SELECT h.id, t.parsed AS activity_hour, h.total_intensity, h.average_intensity,
            row_number() OVER (PARTITION BY h.id, t.parsed ORDER BY h.export_name DESC NULLS LAST,
                h.total_intensity DESC NULLS LAST, h.average_intensity DESC NULLS LAST) AS rn
        FROM hourly_intensities h JOIN ts_lookup t ON h.activity_hour = t.raw WHERE t.parsed IS NOT NULL
    ) WHERE rn = 1
),
every_hour AS (
    SELECT id, activity_hour FROM hourly_steps_canonical
    UNION SELECT id, activity_hour FROM hourly_calories_once
    UNION SELECT id, activity_hour FROM hourly_intensities_once
),
heart_hours AS (
    SELECT id, "date", "hour", avg(value) AS avg_heart_rate, count(*) AS samples FROM zoned GROUP BY id, "date", "hour"
)
SELECT e.id, e.activity_hour, s.step_total AS steps, c.calories, i.total_intensity, i.average_intensity,
    h.avg_heart_rate, coalesce(h.samples, 0) AS samples
FROM every_hour e
LEFT JOIN hourly_steps_canonical s ON e.id = s.id AND e.activity_hour = s.activity_hour
LEFT JOIN hourly_calories_once c ON e.id = c.id AND e.activity_hour = c.activity_hour
LEFT JOIN hourly_intensities_once i ON e.id = i.id AND e.activity_hour = i.activity_hour
LEFT JOIN heart_hours h ON e.id = h.id AND CAST(e.activity_hour AS DATE) = h."date" AND hour(e.activity_hour) = h."hour"
