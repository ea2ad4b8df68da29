WITH checked AS (
    SELECT config_id, t.target, coalesce(t.port, 161) AS port, list_id, mapping_id, endpoint_url,
           coalesce(interval_s, 10) AS interval_s, coalesce(retries, 2) AS retries,
           coalesce(timeout_ms, 1000) AS timeout_ms,
           CASE WHEN coalesce(t.target, '') = '' OR coalesce(list_id, '') = '' OR coalesce(endpoint_url, '') = ''
                     OR t.interval_s <= 0
                THEN 'invalid_target' ELSE e.reason END AS fault
    FROM targets t JOIN endpoint_route e USING (config_id)
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(config_id > min(config_id) OVER (PARTITION BY target, fault), 'duplicate_target', NULL))
           AS reason
FROM checked
