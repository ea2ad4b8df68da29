SELECT target, oid, time_bucket(INTERVAL 15 MINUTE, ts) + quarter * INTERVAL 15 MINUTE AS grid_ts, value,
       epoch_us(grid_ts) - epoch_us(ts) AS age_us
FROM reading_store_upsert, range(5) quarters(quarter)
WHERE age_us >= 0 AND age_us < 3600000000
QUALIFY ts = max(ts) OVER (PARTITION BY target, oid, grid_ts)
