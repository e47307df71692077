SELECT d AS "date", dayname(d) AS day_name, monthname(d) AS month_name, CAST(year(d) AS INT) AS "year",
    CAST(isodow(d) - 1 AS INT) AS weekday, CAST(week(d) AS INT) AS iso_week
FROM (SELECT DISTINCT CAST(parsed AS DATE) AS d FROM ts_lookup WHERE parsed IS NOT NULL)
