SELECT sample_id, target, oid, ts, value_tag, int_value, raw_value
FROM distinct_samples
WHERE value_tag IN (2, 4, 67) AND target IS NOT NULL AND oid IS NOT NULL
