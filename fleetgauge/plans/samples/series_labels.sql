-- Name and unit of everything that a device reported, in a sample or a reply.
SELECT target, oid, value_tag,
       if(coalesce(m.name, '') = '', 'snmp.' || oid, m.name) AS name,
       CASE WHEN value_tag = 67 AND coalesce(m.unit, '') = '' THEN 'ms'
            WHEN coalesce(m.name, '') != '' THEN m.unit ELSE '' END AS unit
FROM (SELECT target, oid, value_tag FROM samples UNION SELECT target, oid, value_tag FROM response_decode)
JOIN devices USING (target)
LEFT JOIN mapping_first_wins m USING (mapping_id, oid)
