j AS (
    SELECT w.id, w.log_id, w."time", w.weight_kg, p.height_cm,
        CASE WHEN p.height_cm > 0 THEN round_even(w.weight_kg / pow(p.height_cm / 100.0, 2) * 10, 0) / 10 END AS bmi
    FROM weigh_ins w LEFT JOIN user_profiles p ON w.id = p.id
)
SELECT id, log_id, "time", weight_kg, height_cm, bmi,
    CASE WHEN bmi IS NULL THEN 'Unknown' WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal weight'
         WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS category
FROM j
