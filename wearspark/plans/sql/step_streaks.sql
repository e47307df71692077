marked AS (
    SELECT id, "date", coalesce(steps >= 10000, false) AS met,
        row_number() OVER (PARTITION BY id ORDER BY "date") AS pos,
        sum(CASE WHEN coalesce(steps >= 10000, false) THEN 0 ELSE 1 END)
            OVER (PARTITION BY id ORDER BY "date" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM activity
),
runs AS (SELECT id, run_id, count(*) AS len, max(pos) AS end_pos FROM marked WHERE met GROUP BY id, run_id),
users AS (SELECT id, max(pos) AS last_pos FROM marked GROUP BY id)
SELECT u.id, CAST(coalesce(max(r.len), 0) AS BIGINT) AS longest_streak,
    CAST(coalesce(arg_max(r.len, r.end_pos), 0) AS BIGINT) AS latest_streak,
    CAST(coalesce(max(r.len) FILTER (WHERE r.end_pos = u.last_pos), 0) AS BIGINT) AS ongoing_streak
FROM users u LEFT JOIN runs r ON u.id = r.id GROUP BY u.id
