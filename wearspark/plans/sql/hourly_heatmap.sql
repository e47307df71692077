SELECT id, CAST(isodow("date") - 1 AS INT) AS weekday,
    ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow("date")] AS day_name,
    avg(step_total) FILTER (WHERE "hour" = 0) AS h0,
    avg(step_total) FILTER (WHERE "hour" = 1) AS h1,
    avg(step_total) FILTER (WHERE "hour" = 2) AS h2,
    avg(step_total) FILTER (WHERE "hour" = 3) AS h3,
    avg(step_total) FILTER (WHERE "hour" = 4) AS h4,
    avg(step_total) FILTER (WHERE "hour" = 5) AS h5,
    avg(step_total) FILTER (WHERE "hour" = 6) AS h6,
    avg(step_total) FILTER (WHERE "hour" = 7) AS h7,
    avg(step_total) FILTER (WHERE "hour" = 8) AS h8,
    avg(step_total) FILTER (WHERE "hour" = 9) AS h9,
    avg(step_total) FILTER (WHERE "hour" = 10) AS h10,
    avg(step_total) FILTER (WHERE "hour" = 11) AS h11,
    avg(step_total) FILTER (WHERE "hour" = 12) AS h12,
    avg(step_total) FILTER (WHERE "hour" = 13) AS h13,
    avg(step_total) FILTER (WHERE "hour" = 14) AS h14,
    avg(step_total) FILTER (WHERE "hour" = 15) AS h15,
    avg(step_total) FILTER (WHERE "hour" = 16) AS h16,
    avg(step_total) FILTER (WHERE "hour" = 17) AS h17,
    avg(step_total) FILTER (WHERE "hour" = 18) AS h18,
    avg(step_total) FILTER (WHERE "hour" = 19) AS h19,
    avg(step_total) FILTER (WHERE "hour" = 20) AS h20,
    avg(step_total) FILTER (WHERE "hour" = 21) AS h21,
    avg(step_total) FILTER (WHERE "hour" = 22) AS h22,
    avg(step_total) FILTER (WHERE "hour" = 23) AS h23
FROM hourly_steps_canonical GROUP BY id, CAST(isodow("date") - 1 AS INT), ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow("date")]
