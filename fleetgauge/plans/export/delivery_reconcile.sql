WITH matches AS (
    SELECT DISTINCT receipt_id, log_id, line_no
    FROM receipts r JOIN collector_log_ingest p ON time_unix_nano = first_nano
    WHERE p.target IS NULL OR p.target = r.target
)
SELECT receipt_id, target, ok, count(log_id) AS logged,
       CASE WHEN ok AND logged = 0 THEN 'lost' WHEN ok AND logged = 1 THEN 'delivered' WHEN ok THEN 'duplicated'
            WHEN logged = 0 THEN 'failed' ELSE 'failed_but_logged' END AS verdict
FROM delivery_classify LEFT JOIN matches USING (receipt_id)
GROUP BY receipt_id, target, ok
