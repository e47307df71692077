b AS (
    SELECT id, min("date") AS first_date, max("date") AS last_date FROM (
        SELECT id, "date" FROM activity UNION ALL SELECT id, "date" FROM nights UNION ALL SELECT id, "date" FROM weigh_ins
    ) GROUP BY id
),
p AS (SELECT * FROM (VALUES
    ('last_7_days', DATE '2025-05-04' - 7), ('last_30_days', DATE '2025-05-04' - 30), ('last_90_days', DATE '2025-05-04' - 90),
    ('this_week', DATE '2025-04-28'), ('this_month', DATE '2025-05-01'), ('all_time', DATE '2025-05-04' - 3650)) t(preset, s))
SELECT b.id, p.preset, CAST(greatest(p.s, b.first_date) AS DATE) AS start_date,
    CAST(least(DATE '2025-05-04', b.last_date) AS DATE) AS end_date
FROM b CROSS JOIN p WHERE greatest(p.s, b.first_date) <= least(DATE '2025-05-04', b.last_date)
