SELECT sample_id, target, oid, value_tag, ts, epoch_us(ts) * 1000 AS time_unix_nano, coalesce(number, 0) AS value
FROM sample_numbers
