-- The finite values that are stamped within ten minutes of their arrival.
SELECT sample_id, target, oid, ts, coalesce(number, 0) AS value
FROM sample_numbers
WHERE isfinite(value) AND ts BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 10 MINUTE
