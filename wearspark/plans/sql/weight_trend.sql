w AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM weigh_ins WHERE weight_kg IS NOT NULL)
SELECT id, "time", weight_kg, bmi,
    CASE WHEN n < 7 THEN weight_kg ELSE avg(weight_kg) OVER (PARTITION BY id ORDER BY "time", weight_kg
        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_kg
FROM w
