SELECT id, avg(steps) AS avg_steps, max(steps) AS max_steps,
    avg(very_active_minutes + fairly_active_minutes) AS avg_mvpa, max(very_active_minutes + fairly_active_minutes) AS max_mvpa,
    avg(calories) AS avg_calories, max(calories) AS max_calories
FROM activity GROUP BY id
