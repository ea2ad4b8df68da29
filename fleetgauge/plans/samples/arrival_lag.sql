WITH lags AS (
    SELECT DISTINCT sample_id, target, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS seconds
    FROM samples WHERE target IS NOT NULL AND ts IS NOT NULL
)
SELECT target, count(*) AS n_samples, min(seconds) AS min_lag_s, max(seconds) AS max_lag_s,
       count(*) FILTER (seconds < -600) AS early, count(*) FILTER (seconds > 600) AS late
FROM lags
GROUP BY target
