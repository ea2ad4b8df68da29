WITH centred AS (
    SELECT *, (epoch_us(ts) - epoch_us(max(ts) OVER series)) / 86400e6 AS days, min(value) OVER series AS base
    FROM reading_store_upsert
    WINDOW series AS (PARTITION BY target, oid)
)
SELECT target, oid, count(*) AS n_readings, max(ts) AS last_ts, regr_slope(value - base, days) AS slope_per_day,
       base + regr_intercept(value - base, days) + 7 * slope_per_day AS projected
FROM centred
GROUP BY target, oid, base
HAVING n_readings >= 10 AND count(DISTINCT value) >= 2 AND last_ts >= min(ts) + INTERVAL 6 HOUR
