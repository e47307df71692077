latest AS (
    SELECT id, arg_max(weight_kg, ("time", weight_kg)) AS weight_kg FROM weigh_ins WHERE weight_kg IS NOT NULL GROUP BY id
),
j AS (
    SELECT l.id, l.weight_kg, p.height_cm, p.age, lower(trim(p.gender)) AS g, lower(trim(p.activity_level)) AS lvl
    FROM latest l JOIN user_profiles p ON l.id = p.id
),
b AS (
    SELECT id, weight_kg,
        CASE WHEN height_cm > 0 THEN round_even(weight_kg / pow(height_cm / 100.0, 2) * 10, 0) / 10 END AS bmi,
        CASE WHEN g = 'male' THEN 10 * weight_kg + 6.25 * height_cm - 5 * age + 5
             WHEN g = 'female' THEN 10 * weight_kg + 6.25 * height_cm - 5 * age - 161 END AS bmr,
        CASE lvl WHEN 'sedentary' THEN 1.2 WHEN 'lightly_active' THEN 1.375 WHEN 'moderately_active' THEN 1.55
            WHEN 'very_active' THEN 1.725 WHEN 'extra_active' THEN 1.9 ELSE 1.2 END AS m
    FROM j
)
SELECT id, weight_kg, bmi, bmr, CAST(round_even(bmr * CAST(m AS DOUBLE), 0) AS BIGINT) AS tdee,
    CAST(round_even(bmr * CAST(m AS DOUBLE), 0) AS BIGINT) - 500 AS lose_calories,
    CAST(round_even(bmr * CAST(m AS DOUBLE), 0) AS BIGINT) AS maintain_calories,
    CAST(round_even(bmr * CAST(m AS DOUBLE), 0) AS BIGINT) + 500 AS gain_calories
FROM b
