c AS (
    SELECT id, count(*) FILTER (WHERE bmi > 0 AND bmi <= 18.5) AS c1, count(*) FILTER (WHERE bmi > 18.5 AND bmi <= 25) AS c2,
        count(*) FILTER (WHERE bmi > 25 AND bmi <= 30) AS c3, count(*) FILTER (WHERE bmi > 30) AS c4
    FROM weigh_ins WHERE bmi > 0 GROUP BY id
),
long AS (
    SELECT id, 'Underweight' AS category, 1 AS class_order, c1 AS weigh_ins, c1 + c2 + c3 + c4 AS total FROM c
    UNION ALL SELECT id, 'Normal', 2, c2, c1 + c2 + c3 + c4 FROM c
    UNION ALL SELECT id, 'Overweight', 3, c3, c1 + c2 + c3 + c4 FROM c
    UNION ALL SELECT id, 'Obese', 4, c4, c1 + c2 + c3 + c4 FROM c
)
SELECT id, category, CAST(class_order AS INT) AS class_order, weigh_ins,
    round_even(100.0 * weigh_ins / total * 10, 0) / 10 AS share
FROM long
