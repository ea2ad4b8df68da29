WITH measured AS (
    SELECT target, interval_s,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY target ORDER BY ts))) / 1e6 AS seconds
    FROM retry_resolve JOIN poll_plan_build USING (target, oid)
    WHERE position = 1
)
SELECT target, interval_s, count(*) AS periods, median(seconds) AS median_s, max(seconds) AS max_s,
       median_s / interval_s AS stretch
FROM measured
WHERE seconds IS NOT NULL
GROUP BY target, interval_s
