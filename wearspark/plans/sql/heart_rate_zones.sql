SELECT id, "time", value, "date", CAST("hour" AS INT) AS "hour", CAST("minute" AS INT) AS "minute",
    zone, zone_order
FROM zoned
