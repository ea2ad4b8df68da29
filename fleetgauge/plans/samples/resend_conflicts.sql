SELECT target, oid, ts, min(sample_id) AS first_sample_id, arg_min(value, sample_id) AS first_value,
       max(sample_id) AS last_sample_id, arg_max(value, sample_id) AS last_value
FROM gauge_value
GROUP BY target, oid, ts
HAVING count(DISTINCT value) > 1
