c AS (
    SELECT id,
        count(*) FILTER (WHERE sleep_efficiency_pct > 0 AND sleep_efficiency_pct <= 65) AS c1,
        count(*) FILTER (WHERE sleep_efficiency_pct > 65 AND sleep_efficiency_pct <= 75) AS c2,
        count(*) FILTER (WHERE sleep_efficiency_pct > 75 AND sleep_efficiency_pct <= 85) AS c3,
        count(*) FILTER (WHERE sleep_efficiency_pct > 85 AND sleep_efficiency_pct <= 100) AS c4
    FROM nights GROUP BY id
),
long AS (
    SELECT id, 'Poor' AS quality, 1 AS class_order, c1 AS nights, c1 + c2 + c3 + c4 AS total FROM c
    UNION ALL SELECT id, 'Fair', 2, c2, c1 + c2 + c3 + c4 FROM c
    UNION ALL SELECT id, 'Good', 3, c3, c1 + c2 + c3 + c4 FROM c
    UNION ALL SELECT id, 'Excellent', 4, c4, c1 + c2 + c3 + c4 FROM c
)
SELECT id, quality, CAST(class_order AS INT) AS class_order, nights,
    CASE WHEN total > 0 THEN 100.0 * nights / total END AS share
FROM long
