-- What series_cardinality estimates.
SELECT endpoint_url, grain, time_bucket(width, ts) AS bucket_start, count(*) AS points,
       count(DISTINCT (target, name, unit)) AS n_series
FROM samples_to_gauges JOIN devices USING (target),
     (VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOUR)) grains(grain, width)
GROUP BY ALL
