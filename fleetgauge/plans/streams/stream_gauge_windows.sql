SELECT oid, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS points, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM on_time_values
GROUP BY ALL
