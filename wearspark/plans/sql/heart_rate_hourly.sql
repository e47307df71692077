SELECT id, "date", CAST("hour" AS INT) AS "hour", avg(value) AS mean, min(value) AS min, max(value) AS max
FROM zoned GROUP BY id, "date", "hour"
