SELECT sample_id, target, oid, value_tag, ts,
       CASE WHEN target IS NULL OR oid IS NULL OR value_tag IS NULL THEN 'incomplete'
            WHEN config_id IS NULL THEN 'unknown_target'
            WHEN planned IS NULL THEN 'unplanned'
            WHEN value_tag NOT IN (2, 4, 67) THEN 'unsupported_type' END AS reason
FROM distinct_samples LEFT JOIN devices USING (target) LEFT JOIN planned_series USING (target, oid)
WHERE reason IS NOT NULL
