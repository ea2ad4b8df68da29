WITH hourly AS (
    SELECT target, oid, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, max(value) AS peak
    FROM reading_store_upsert GROUP BY ALL
)
SELECT target, a.oid AS oid_a, b.oid AS oid_b, count(*) AS n_hours, corr(a.peak, b.peak) AS correlation
FROM hourly a JOIN hourly b USING (target, hour_start)
WHERE a.oid < b.oid
GROUP BY ALL
HAVING n_hours >= 12 AND min(a.peak) < max(a.peak) AND min(b.peak) < max(b.peak) AND abs(correlation) >= 0.8
