WITH marked AS (
    SELECT *, count(*) FILTER (ok) OVER posts AS successes, lead(ts) OVER posts AS next_ts
    FROM delivery_classify
    WINDOW posts AS (PARTITION BY endpoint_url ORDER BY ts, receipt_id)
)
SELECT endpoint_url, first(receipt_id ORDER BY ts, receipt_id) AS first_receipt_id, min(ts) AS start_ts,
       max(ts) AS last_ts, count(*) AS failed_posts, last(next_ts ORDER BY ts, receipt_id) AS recovered_ts
FROM marked
WHERE NOT ok
GROUP BY endpoint_url, successes
HAVING failed_posts >= 3
