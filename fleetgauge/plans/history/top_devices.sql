WITH peaks AS (
    SELECT oid, (ts AT TIME ZONE 'UTC')::DATE AS utc_date, target, max(value) AS peak,
           first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM reading_store_upsert GROUP BY ALL
)
SELECT oid, utc_date, row_number() OVER (PARTITION BY oid, utc_date ORDER BY peak DESC, target)::INT AS place,
       target, peak, peak_ts
FROM peaks
QUALIFY place <= 10
