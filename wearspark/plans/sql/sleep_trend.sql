SELECT id, "date", hours_asleep, hours_in_bed,
    avg(hours_asleep) OVER w AS rolling_hours_asleep, avg(sleep_efficiency) OVER w AS rolling_efficiency,
    100.0 * avg(sleep_efficiency) OVER w AS rolling_efficiency_pct
FROM nights WINDOW w AS (PARTITION BY id ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
