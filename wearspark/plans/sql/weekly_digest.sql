edits AS (
    SELECT id, CAST(saved_at AS TIMESTAMP) AS saved_at, body FROM goal_edits WHERE TRY_CAST(saved_at AS TIMESTAMP) IS NOT NULL
),
days AS (
    SELECT s.*, COALESCE(
        (SELECT e.body FROM edits e WHERE e.id = s.id AND CAST(e.saved_at AS DATE) <= s."date"
         ORDER BY e.saved_at DESC, e.body DESC LIMIT 1),
        (SELECT max(g.body) FROM goal_files g WHERE g.id = s.id)) AS body
    FROM scored_all s
),
pairs AS (
    SELECT id, "date", body, unnest([
        {'goal': 'steps', 'value': CAST(steps AS DOUBLE), 'usual': 10000},
        {'goal': 'active_minutes', 'value': very_active_minutes + fairly_active_minutes, 'usual': 30},
        {'goal': 'sleep_hours', 'value': total_minutes_asleep / 60, 'usual': 8},
        {'goal': 'sleep_efficiency', 'value': sleep_efficiency, 'usual': 0.85},
        {'goal': 'calories', 'value': calories, 'usual': 2500},
        {'goal': 'health_score', 'value': health_score, 'usual': 75}], recursive := true)
    FROM days
),
stated AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.' || goal)
                        IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.' || goal) AS DOUBLE) END AS number
    FROM pairs
),
met AS (
    SELECT id, date_trunc('week', "date") AS week_start, count(*) AS goals_met
    FROM (SELECT *, COALESCE(CASE WHEN goal IN ('steps', 'active_minutes', 'calories') THEN trunc(number) ELSE number END, usual)
              AS target FROM stated)
    WHERE value >= target AND target > 0
    GROUP BY ALL
),
weeks AS (
    SELECT id, date_trunc('week', "date") AS week_start, count(*) AS days, avg(steps) AS avg_steps,
        avg(total_minutes_asleep / 60) AS avg_hours_asleep, avg(health_score) AS avg_health_score
    FROM scored_all GROUP BY ALL
)
SELECT w.id, CAST(w.week_start AS DATE) AS week_start, w.days, w.avg_steps, w.avg_hours_asleep, w.avg_health_score,
    w.avg_steps - b.avg_steps AS steps_change, COALESCE(m.goals_met, 0) AS goals_met
FROM weeks w
LEFT JOIN weeks b ON b.id = w.id AND b.week_start = w.week_start - INTERVAL 7 DAY
LEFT JOIN met m ON m.id = w.id AND m.week_start = w.week_start
