SELECT target, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY target ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT target, received_at FROM samples) JOIN devices USING (target)
QUALIFY epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM samples))) - epoch_us(silent_from)
    > interval_s::BIGINT * 3000000
