SELECT id, 'steps' AS x_metric, 'calories' AS y_metric,
    CASE WHEN regr_count(calories, steps) >= 2 AND regr_sxx(calories, steps) > 0 AND regr_syy(calories, steps) > 0
         THEN regr_sxy(calories, steps) / sqrt(regr_sxx(calories, steps) * regr_syy(calories, steps)) END AS r,
    regr_count(calories, steps) AS n
FROM activity GROUP BY id
