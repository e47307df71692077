SELECT id, "date", strftime("date", '%Y-%m-%d') AS date_text,
    CASE WHEN total_minutes_asleep IS NULL OR total_minutes_asleep < 0 THEN '00:00'
         ELSE lpad(CAST(total_minutes_asleep // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(total_minutes_asleep % 60 AS VARCHAR), 2, '0')
    END AS asleep_text,
    CASE WHEN steps IS NULL THEN 'N/A' ELSE format('{:,}', steps) END AS steps_text,
    CASE WHEN calories IS NULL THEN 'N/A' ELSE format('{:,}', calories) END AS calories_text
FROM merged
