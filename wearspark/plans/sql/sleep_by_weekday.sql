SELECT id, CAST(isodow("date") - 1 AS INT) AS weekday, dayname("date") AS day_name,
    avg(total_minutes_asleep) / 60.0 AS avg_hours_asleep
FROM nights WHERE total_minutes_asleep IS NOT NULL GROUP BY id, CAST(isodow("date") - 1 AS INT), dayname("date")
ORDER BY id, weekday
