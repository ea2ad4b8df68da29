WITH histories AS (
    SELECT *,
           list(value) OVER (PARTITION BY target, oid ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS recent
    FROM reading_store_upsert
)
SELECT target, oid, ts, value, list_avg(recent) AS recent_mean,
       list_stddev_samp([earlier - recent[1] FOR earlier IN recent]) AS recent_sd,
       list_avg([value - earlier FOR earlier IN recent]) / nullif(recent_sd, 0) AS score
FROM histories
WHERE len(recent) = 20 AND list_min(recent) < list_max(recent) AND abs(score) > 4
