SELECT target, position, oid, interval_s, retries, timeout_ms, u.host AS collector_host, u.port AS collector_port,
       name AS map_name, unit AS map_unit
FROM devices
JOIN oid_list_validate l USING (list_id)
JOIN split_urls u USING (endpoint_url)
LEFT JOIN mapping_first_wins USING (mapping_id, oid)
WHERE l.reason IS NULL
