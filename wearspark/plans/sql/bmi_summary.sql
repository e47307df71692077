b AS (
    SELECT id, arg_min(bmi, ("time", bmi)) AS first_bmi, arg_max(bmi, ("time", bmi)) AS latest_bmi, avg(bmi) AS mean_bmi
    FROM weigh_ins WHERE bmi IS NOT NULL GROUP BY id
)
SELECT id, first_bmi, latest_bmi, latest_bmi - first_bmi AS change_bmi, mean_bmi,
    CASE WHEN latest_bmi < 18.5 THEN 'Underweight' WHEN latest_bmi < 25 THEN 'Normal' WHEN latest_bmi < 30 THEN 'Overweight'
         ELSE 'Obese' END AS category
FROM b
