SELECT target, oid, lag(ts) OVER (PARTITION BY target, oid ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // (interval_s::BIGINT * 1000000) - 1 AS missed_polls
FROM reading_store_upsert JOIN devices USING (target)
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > interval_s::BIGINT * 2000000
