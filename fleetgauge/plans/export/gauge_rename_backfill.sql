SELECT log_id, line_no, point_no, target, coalesce(m.name, p.name) AS name,
       coalesce(nullif(m.unit, ''), p.unit) AS unit, if(m.name IS NULL, NULL, p.name) AS old_name,
       value, time_unix_nano
FROM collector_log_ingest p
LEFT JOIN devices d USING (target)
LEFT JOIN mapping_first_wins m ON m.mapping_id = d.mapping_id AND p.name = 'snmp.' || m.oid AND m.name != ''
