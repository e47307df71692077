p AS (SELECT * FROM (VALUES ('march', DATE '2025-03-01', DATE '2025-03-31'), ('april', DATE '2025-04-01', DATE '2025-04-30'),
    ('overlap_week', DATE '2025-03-31', DATE '2025-04-06')) t(label, s, e))
SELECT a.id, p.label, avg(a.steps) AS mean, quantile_cont(a.steps, 0.5) AS median, CAST(min(a.steps) AS DOUBLE) AS min,
    CAST(max(a.steps) AS DOUBLE) AS max, stddev_samp(a.steps) AS std, CAST(sum(a.steps) AS DOUBLE) AS total,
    count(a.steps) AS days
FROM activity a JOIN p ON a."date" BETWEEN p.s AND p.e
WHERE a.steps IS NOT NULL GROUP BY a.id, p.label
