SELECT target, oid, ts, sample_id, value
FROM gauge_value
WHERE isfinite(value)
QUALIFY sample_id = max(sample_id) OVER (PARTITION BY target, oid, ts)
