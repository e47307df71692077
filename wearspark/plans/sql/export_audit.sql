audit_times AS (
    SELECT 'daily_activity' AS table_name, r.export_name, r.id, CAST(l.parsed AS DATE) AS "date"
        FROM daily_activity r LEFT JOIN ts_lookup l ON r.activity_date = l.raw
    UNION ALL SELECT 'sleep_log' AS table_name, r.export_name, r.id, CAST(l.parsed AS DATE) AS "date"
        FROM sleep_log r LEFT JOIN ts_lookup l ON r.sleep_day = l.raw
    UNION ALL SELECT 'heart_rate_seconds' AS table_name, r.export_name, r.id, CAST(l.parsed AS DATE) AS "date"
        FROM heart_rate_seconds r LEFT JOIN ts_lookup l ON r."time" = l.raw
    UNION ALL SELECT 'weight_log' AS table_name, r.export_name, r.id, CAST(l.parsed AS DATE) AS "date"
        FROM weight_log r LEFT JOIN ts_lookup l ON r."date" = l.raw
    UNION ALL SELECT 'hourly_steps' AS table_name, r.export_name, r.id, CAST(l.parsed AS DATE) AS "date"
        FROM hourly_steps r LEFT JOIN ts_lookup l ON r.activity_hour = l.raw
    UNION ALL SELECT 'hourly_calories' AS table_name, r.export_name, r.id, CAST(l.parsed AS DATE) AS "date"
        FROM hourly_calories r LEFT JOIN ts_lookup l ON r.activity_hour = l.raw
    UNION ALL SELECT 'hourly_intensities' AS table_name, r.export_name, r.id, CAST(l.parsed AS DATE) AS "date"
        FROM hourly_intensities r LEFT JOIN ts_lookup l ON r.activity_hour = l.raw
),
audit_distinct AS (
    SELECT 'daily_activity' AS table_name, export_name, count(*) AS n FROM (SELECT DISTINCT * FROM daily_activity) GROUP BY export_name
    UNION ALL SELECT 'sleep_log' AS table_name, export_name, count(*) AS n FROM (SELECT DISTINCT * FROM sleep_log) GROUP BY export_name
    UNION ALL SELECT 'heart_rate_seconds' AS table_name, export_name, count(*) AS n FROM (SELECT DISTINCT * FROM heart_rate_seconds) GROUP BY export_name
    UNION ALL SELECT 'weight_log' AS table_name, export_name, count(*) AS n FROM (SELECT DISTINCT * FROM weight_log) GROUP BY export_name
    UNION ALL SELECT 'hourly_steps' AS table_name, export_name, count(*) AS n FROM (SELECT DISTINCT * FROM hourly_steps) GROUP BY export_name
    UNION ALL SELECT 'hourly_calories' AS table_name, export_name, count(*) AS n FROM (SELECT DISTINCT * FROM hourly_calories) GROUP BY export_name
    UNION ALL SELECT 'hourly_intensities' AS table_name, export_name, count(*) AS n FROM (SELECT DISTINCT * FROM hourly_intensities) GROUP BY export_name
),
audit_days AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id, "date") AS exports
    FROM (SELECT DISTINCT table_name, export_name, id, "date" FROM audit_times WHERE "date" IS NOT NULL)
),
audit_shared AS (
    SELECT table_name, export_name, count(*) AS user_days, count(*) FILTER (WHERE exports > 1) AS shared_user_days
    FROM audit_days GROUP BY table_name, export_name
)
SELECT t.table_name, t.export_name, count(*) AS row_count, count(*) - any_value(d.n) AS repeated_rows,
    count(*) FILTER (WHERE t."date" IS NULL) AS unparsed_times, count(DISTINCT t.id) AS users,
    coalesce(any_value(s.user_days), 0) AS user_days, coalesce(any_value(s.shared_user_days), 0) AS shared_user_days,
    min(t."date") AS first_date, max(t."date") AS last_date
FROM audit_times t
JOIN audit_distinct d ON t.table_name = d.table_name AND t.export_name = d.export_name
LEFT JOIN audit_shared s ON t.table_name = s.table_name AND t.export_name = s.export_name
GROUP BY t.table_name, t.export_name
