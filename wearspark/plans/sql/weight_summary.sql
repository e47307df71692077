SELECT id, arg_min(weight_kg, ("time", weight_kg)) AS first_kg, arg_max(weight_kg, ("time", weight_kg)) AS latest_kg,
    arg_max(weight_kg, ("time", weight_kg)) - arg_min(weight_kg, ("time", weight_kg)) AS change_kg,
    avg(weight_kg) AS mean_kg, min(weight_kg) AS min_kg, max(weight_kg) AS max_kg, count(*) AS weigh_ins
FROM weigh_ins WHERE weight_kg IS NOT NULL GROUP BY id
