WITH marked AS (
    SELECT *, count(DISTINCT value) OVER series AS n_values, max(ts) OVER series AS series_end,
           row_number() OVER (series ORDER BY ts)
               - row_number() OVER (PARTITION BY target, oid, value ORDER BY ts) AS others_before
    FROM reading_store_upsert
    WINDOW series AS (PARTITION BY target, oid)
)
SELECT target, oid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, value,
       end_ts = series_end AS ongoing
FROM marked
WHERE n_values >= 10
GROUP BY target, oid, value, others_before, series_end
HAVING n_readings >= 10
