SELECT raw, CAST(parsed AS TIMESTAMP) AS parsed FROM ts_lookup
