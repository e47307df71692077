zones AS (SELECT * FROM (VALUES ('Rest', 1), ('Fat Burn', 2), ('Cardio', 3), ('Peak', 4), ('Abnormal', 5)) z(zone, zone_order)),
users AS (SELECT DISTINCT id FROM zoned),
agg AS (SELECT id, zone, count(*) AS samples, min(value) AS min_bpm, max(value) AS max_bpm FROM zoned WHERE zone IS NOT NULL
        GROUP BY id, zone)
SELECT u.id, z.zone, CAST(z.zone_order AS INT) AS zone_order, coalesce(a.samples, 0) AS samples,
    coalesce(a.samples, 0) * 1.0 / 60.0 AS minutes, a.min_bpm, a.max_bpm
FROM users u CROSS JOIN zones z LEFT JOIN agg a ON a.id = u.id AND a.zone = z.zone
