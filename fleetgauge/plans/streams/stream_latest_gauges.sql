SELECT target, oid, sample_id, name, unit, value, ts
FROM samples_to_gauges
QUALIFY row_number() OVER (PARTITION BY target, oid ORDER BY ts DESC, sample_id DESC) = 1
