WITH levels AS (
    SELECT oid, (ts AT TIME ZONE 'UTC')::DATE AS utc_date, target, median(value) AS level
    FROM reading_store_upsert GROUP BY ALL
), fleets AS (
    SELECT oid, utc_date, count(*) AS peers, median(level) AS peer_median, mad(level) AS peer_mad
    FROM levels GROUP BY ALL
)
SELECT *
FROM levels JOIN fleets USING (oid, utc_date)
WHERE peers >= 5 AND peer_mad > 0 AND abs(level - peer_median) > 5 * peer_mad
