-- Canonical tables written in DuckDB SQL over the raw export tables.
-- Used by the tests as an independent statement of what the Spark jobs
-- return: times are parsed once per distinct string and joined back, and
-- repeated rows are reduced with row_number instead of a struct maximum.
WITH
raw_times AS (
    SELECT activity_date AS raw FROM daily_activity
    UNION SELECT sleep_day FROM sleep_log
    UNION SELECT "time" FROM heart_rate_seconds
    UNION SELECT "date" FROM weight_log
    UNION SELECT activity_hour FROM hourly_steps
    UNION SELECT activity_hour FROM hourly_calories
    UNION SELECT activity_hour FROM hourly_intensities
),
raw_parts AS (
    SELECT raw, s,
        regexp_matches(s, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])$') AS is_us,
        regexp_matches(s, '^(\d{1,2})/(\d{1,2})/(\d{4})$') AS is_usd,
        regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):([0-5]\d):([0-5]\d))?$') AS is_iso,
        regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])$',
                       ['mo', 'dd', 'yy', 'hh', 'mi', 'ss', 'ap']) AS us,
        regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['mo', 'dd', 'yy']) AS usd,
        regexp_extract(s, '^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):([0-5]\d):([0-5]\d))?$',
                       ['yy', 'mo', 'dd', 'hh', 'mi', 'ss']) AS iso
    FROM (SELECT raw, trim(raw, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM raw_times WHERE raw IS NOT NULL)
),
ts_lookup AS (
    SELECT raw,
        CAST(CASE
            WHEN is_us THEN CASE WHEN TRY_CAST(us.hh AS INT) BETWEEN 1 AND 12 THEN
                try(make_timestamp(TRY_CAST(us.yy AS BIGINT), TRY_CAST(us.mo AS BIGINT), TRY_CAST(us.dd AS BIGINT),
                    TRY_CAST(us.hh AS BIGINT) % 12 + CASE WHEN upper(us.ap) = 'PM' THEN 12 ELSE 0 END,
                    TRY_CAST(us.mi AS BIGINT), TRY_CAST(us.ss AS DOUBLE))) END
            WHEN is_usd THEN try(make_timestamp(TRY_CAST(usd.yy AS BIGINT), TRY_CAST(usd.mo AS BIGINT),
                    TRY_CAST(usd.dd AS BIGINT), 0, 0, 0.0))
            WHEN is_iso THEN CASE WHEN coalesce(TRY_CAST(nullif(iso.hh, '') AS INT), 0) BETWEEN 0 AND 23 THEN
                try(make_timestamp(TRY_CAST(iso.yy AS BIGINT), TRY_CAST(iso.mo AS BIGINT), TRY_CAST(iso.dd AS BIGINT),
                    coalesce(TRY_CAST(nullif(iso.hh, '') AS BIGINT), 0), coalesce(TRY_CAST(nullif(iso.mi, '') AS BIGINT), 0),
                    coalesce(TRY_CAST(nullif(iso.ss, '') AS DOUBLE), 0.0))) END
        END AS TIMESTAMP) AS parsed
    FROM raw_parts
),
activity_resolved AS (
    SELECT a.id, CAST(t.parsed AS DATE) AS "date", coalesce(a.total_steps, a.steps) AS steps, a.total_distance,
        a.very_active_minutes, a.fairly_active_minutes, a.lightly_active_minutes, a.sedentary_minutes,
        a.calories, a.export_name
    FROM daily_activity a LEFT JOIN ts_lookup t ON a.activity_date = t.raw
),
activity_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, "date" ORDER BY export_name DESC NULLS LAST,
        steps DESC NULLS LAST, calories DESC NULLS LAST, total_distance DESC NULLS LAST,
        very_active_minutes DESC NULLS LAST, fairly_active_minutes DESC NULLS LAST,
        lightly_active_minutes DESC NULLS LAST, sedentary_minutes DESC NULLS LAST) AS rn
    FROM activity_resolved WHERE "date" IS NOT NULL
),
activity AS (
    SELECT id, "date", steps, total_distance, very_active_minutes, fairly_active_minutes,
        lightly_active_minutes, sedentary_minutes, calories,
        round_even(CAST(lightly_active_minutes + fairly_active_minutes + very_active_minutes AS DOUBLE)
            / nullif(lightly_active_minutes + fairly_active_minutes + very_active_minutes + sedentary_minutes, 0)
            * 10000, 0) / 10000 AS active_ratio,
        round_even(CAST(fairly_active_minutes + 2 * very_active_minutes AS DOUBLE)
            / nullif(lightly_active_minutes + fairly_active_minutes + very_active_minutes, 0)
            * 10000, 0) / 10000 AS intensity_ratio,
        export_name
    FROM activity_ranked WHERE rn = 1
),
nights_ranked AS (
    SELECT s.id, CAST(t.parsed AS DATE) AS "date", s.total_sleep_records, s.total_minutes_asleep,
        s.total_time_in_bed,
        row_number() OVER (PARTITION BY s.id, CAST(t.parsed AS DATE) ORDER BY s.export_name DESC NULLS LAST,
            s.total_minutes_asleep DESC NULLS LAST, s.total_time_in_bed DESC NULLS LAST,
            s.total_sleep_records DESC NULLS LAST) AS rn
    FROM sleep_log s JOIN ts_lookup t ON s.sleep_day = t.raw
    WHERE t.parsed IS NOT NULL
),
nights AS (
    SELECT id, "date", total_sleep_records, total_minutes_asleep, total_time_in_bed,
        round_even(CAST(total_minutes_asleep AS DOUBLE) / nullif(total_time_in_bed, 0) * 10000, 0) / 10000
            AS sleep_efficiency,
        round_even(round_even(CAST(total_minutes_asleep AS DOUBLE) / nullif(total_time_in_bed, 0) * 10000, 0)
            / 10000 * 100 * 100, 0) / 100 AS sleep_efficiency_pct,
        total_minutes_asleep / 60.0 AS hours_asleep,
        total_time_in_bed / 60.0 AS hours_in_bed
    FROM nights_ranked WHERE rn = 1
),
samples AS (
    SELECT DISTINCT h.id, t.parsed AS "time", h.value
    FROM heart_rate_seconds h JOIN ts_lookup t ON h."time" = t.raw
    WHERE t.parsed IS NOT NULL AND h.value IS NOT NULL
),
zoned AS (
    SELECT id, "time", value, CAST("time" AS DATE) AS "date", hour("time") AS "hour", minute("time") AS "minute",
        CASE WHEN value > 0 AND value <= 60 THEN 'Rest' WHEN value > 60 AND value <= 70 THEN 'Fat Burn'
             WHEN value > 70 AND value <= 85 THEN 'Cardio' WHEN value > 85 AND value <= 100 THEN 'Peak'
             WHEN value > 100 AND value <= 300 THEN 'Abnormal' END AS zone,
        CASE WHEN value > 0 AND value <= 60 THEN 1 WHEN value > 60 AND value <= 70 THEN 2
             WHEN value > 70 AND value <= 85 THEN 3 WHEN value > 85 AND value <= 100 THEN 4
             WHEN value > 100 AND value <= 300 THEN 5 END AS zone_order
    FROM samples
),
weigh_parsed AS (
    SELECT w.id, w.log_id, t.parsed AS "time", w.weight_kg, w.weight_pounds, w.bmi, w.is_manual_report,
        w.export_name
    FROM weight_log w JOIN ts_lookup t ON w."date" = t.raw
    WHERE t.parsed IS NOT NULL
),
weigh_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, log_id ORDER BY export_name DESC NULLS LAST,
        weight_kg DESC NULLS LAST, weight_pounds DESC NULLS LAST, bmi DESC NULLS LAST, "time" DESC NULLS LAST,
        is_manual_report DESC NULLS LAST) AS rn
    FROM weigh_parsed WHERE log_id IS NOT NULL
),
weigh_once AS (
    SELECT id, log_id, "time", weight_kg, weight_pounds, bmi, is_manual_report FROM weigh_ranked WHERE rn = 1
    UNION ALL
    SELECT id, NULL, "time", weight_kg, weight_pounds, bmi, max(is_manual_report)
    FROM weigh_parsed WHERE log_id IS NULL GROUP BY id, "time", weight_kg, weight_pounds, bmi
),
weigh_ins AS (
    SELECT id, log_id, "time", CAST("time" AS DATE) AS "date",
        coalesce(weight_kg, weight_pounds / 2.20462) AS weight_kg,
        coalesce(weight_pounds, weight_kg * 2.20462) AS weight_pounds,
        bmi, is_manual_report
    FROM weigh_once
),
hr_daily AS (
    SELECT id, "date",
        round_even(avg(value) * 10, 0) / 10 AS avg_heart_rate,
        min(value) AS min_heart_rate, max(value) AS max_heart_rate,
        round_even((
            CASE WHEN (0.05::DOUBLE * (count(value) - 1) - floor(0.05::DOUBLE * (count(value) - 1))) >= 0.5
                THEN list_sort(list(value))[CAST(ceil(0.05::DOUBLE * (count(value) - 1)) AS BIGINT) + 1] - (list_sort(list(value))[CAST(ceil(0.05::DOUBLE * (count(value) - 1)) AS BIGINT) + 1] - list_sort(list(value))[CAST(floor(0.05::DOUBLE * (count(value) - 1)) AS BIGINT) + 1]) * (1 - (0.05::DOUBLE * (count(value) - 1) - floor(0.05::DOUBLE * (count(value) - 1))))
                ELSE list_sort(list(value))[CAST(floor(0.05::DOUBLE * (count(value) - 1)) AS BIGINT) + 1] + (list_sort(list(value))[CAST(ceil(0.05::DOUBLE * (count(value) - 1)) AS BIGINT) + 1] - list_sort(list(value))[CAST(floor(0.05::DOUBLE * (count(value) - 1)) AS BIGINT) + 1]) * (0.05::DOUBLE * (count(value) - 1) - floor(0.05::DOUBLE * (count(value) - 1))) END) * 10, 0) / 10 AS resting_heart_rate,
        count(*) FILTER (WHERE zone = 'Rest') AS time_in_rest_zone,
        count(*) FILTER (WHERE zone = 'Fat Burn') AS time_in_fat_burn_zone,
        count(*) FILTER (WHERE zone = 'Cardio') AS time_in_cardio_zone,
        count(*) FILTER (WHERE zone = 'Peak') AS time_in_peak_zone,
        count(value) AS measurements
    FROM zoned GROUP BY id, "date"
),
day_weight AS (
    SELECT id, "date", weight_kg, bmi FROM (
        SELECT *, row_number() OVER (PARTITION BY id, "date" ORDER BY "time" DESC, log_id DESC NULLS LAST) AS rn
        FROM weigh_ins WHERE weight_kg IS NOT NULL
    ) WHERE rn = 1
),
merged AS (
    SELECT a.id, a."date", a.steps, a.total_distance, a.very_active_minutes, a.fairly_active_minutes,
        a.lightly_active_minutes, a.sedentary_minutes, a.calories,
        n.total_minutes_asleep, n.total_time_in_bed, n.sleep_efficiency, w.weight_kg, w.bmi,
        h.avg_heart_rate, h.min_heart_rate, h.max_heart_rate, h.resting_heart_rate, h.time_in_rest_zone,
        h.time_in_fat_burn_zone, h.time_in_cardio_zone, h.time_in_peak_zone, h.measurements
    FROM activity a
    LEFT JOIN nights n ON a.id = n.id AND a."date" = n."date"
    LEFT JOIN day_weight w ON a.id = w.id AND a."date" = w."date"
    LEFT JOIN hr_daily h ON a.id = h.id AND a."date" = h."date"
),
components AS (
    SELECT *,
        least(greatest(coalesce(CAST(steps AS DOUBLE), 0.0) / 10000.0 * 100.0, 0.0), 100.0) AS steps_score,
        least(greatest((coalesce(CAST(fairly_active_minutes AS DOUBLE), 0.0)
            + 2 * coalesce(CAST(very_active_minutes AS DOUBLE), 0.0)) / 30.0 * 100.0, 0.0), 100.0) AS activity_score,
        0.7 * (least(greatest(coalesce(CAST(total_minutes_asleep AS DOUBLE), 0.0) - 360.0, 0.0), 180.0) / 180.0 * 100.0)
            + 0.3 * least(greatest(coalesce(sleep_efficiency, 0.0) * 100.0, 0.0), 100.0) AS sleep_score,
        coalesce(resting_heart_rate, CAST(min_heart_rate AS DOUBLE), 0.0) AS r_hr
    FROM merged
),
scored_all AS (
    SELECT *,
        round_even((0.30 * steps_score + 0.25 * activity_score + 0.25 * sleep_score + 0.20 * heart_rate_score) * 10, 0)
            / 10 AS health_score
    FROM (SELECT *, CASE WHEN r_hr >= 40 AND r_hr <= 100 THEN 100.0 - (r_hr - 40.0) / 60.0 * 100.0 ELSE 40.0 END
            AS heart_rate_score FROM components)
),
hourly_steps_canonical AS (
    SELECT id, activity_hour, CAST(activity_hour AS DATE) AS "date", hour(activity_hour) AS "hour", step_total
    FROM (
        SELECT h.id, t.parsed AS activity_hour, h.step_total,
            row_number() OVER (PARTITION BY h.id, t.parsed ORDER BY h.export_name DESC NULLS LAST,
                h.step_total DESC NULLS LAST) AS rn
        FROM hourly_steps h JOIN ts_lookup t ON h.activity_hour = t.raw
        WHERE t.parsed IS NOT NULL
    ) WHERE rn = 1
)
