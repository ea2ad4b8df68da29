SELECT target, oid, grain, time_bucket(width, ts) AS bucket_start, count(*) AS n_readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS last_value
FROM reading_store_upsert, (VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOUR)) grains(grain, width)
GROUP BY ALL
