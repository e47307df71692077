p AS (
    SELECT id, "date", 100.0 * CAST(lightly_active_minutes + fairly_active_minutes + very_active_minutes AS DOUBLE)
        / nullif(lightly_active_minutes + fairly_active_minutes + very_active_minutes + sedentary_minutes, 0) AS active_pct
    FROM activity
)
SELECT id, "date", active_pct,
    avg(active_pct) OVER (PARTITION BY id ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_active_pct
FROM p
