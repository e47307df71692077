SELECT id, "date", avg(value) AS mean, min(value) AS min, max(value) AS max,
    quantile_cont(value, 0.05) AS p05, stddev_samp(value) AS variability, max(value) - min(value) AS value_range,
    count(value) AS samples
FROM zoned GROUP BY id, "date"
