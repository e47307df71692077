f AS (
    SELECT id, "date", "time", value,
        count(*) OVER (PARTITION BY id, "date") AS n,
        row_number() OVER (PARTITION BY id, "date" ORDER BY "time", value) AS pos,
        avg(value) OVER w AS m, stddev_samp(value) OVER w AS s
    FROM zoned WINDOW w AS (PARTITION BY id, "date" ORDER BY "time", value ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT id, "date", "time", value, CASE WHEN n >= 20 THEN m END AS rolling_mean, CASE WHEN n >= 20 THEN s END AS rolling_std
FROM f WHERE (n >= 10 AND n < 20) OR (n >= 20 AND pos >= 5)
