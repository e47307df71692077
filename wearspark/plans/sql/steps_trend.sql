SELECT id, "date", steps,
    avg(steps) OVER (PARTITION BY id ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_steps
FROM activity
