WITH aged AS (
    SELECT *, ts < (SELECT date_trunc('hour', max(received_at) - INTERVAL 12 HOUR) FROM samples) AS expired
    FROM reading_store_upsert
)
SELECT target, oid, IF(expired, date_trunc('hour', aged.ts), aged.ts) AS ts, IF(expired, 'hour', 'raw') AS grain,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, aged.ts) AS last_value
FROM aged
GROUP BY 1, 2, 3, 4
