-- Each distinct packet with all that can be read from it, judged as a request or as a response.
WITH gathered AS (
    SELECT packet_id, list(w ORDER BY step) AS e FROM wire_elements w GROUP BY packet_id
), judged AS (
    SELECT *, coalesce(len(e), 0) AS sound,
           CASE WHEN sound < 1 THEN 'invalid_message' WHEN sound < 2 THEN 'version_missing'
                WHEN e[2].number != 1 THEN 'version_mismatch' WHEN sound < 3 THEN 'community_missing'
                WHEN sound < 4 THEN 'pdu_missing'
                WHEN e[4].tag != if(direction = 'request', 160, 162) THEN 'unexpected_pdu'
                WHEN sound < 7 THEN 'invalid_pdu_header' END AS header_fault,
           coalesce(header_fault,
                    CASE sound WHEN 7 THEN 'invalid_varbind_list' WHEN 8 THEN 'invalid_varbind'
                               WHEN 9 THEN 'invalid_oid' WHEN 10 THEN 'missing_value' END) AS reason,
           if(header_fault IS NULL, e, NULL) AS h, if(reason IS NULL, e, NULL) AS v
    FROM (SELECT DISTINCT * FROM packets) LEFT JOIN gathered USING (packet_id)
)
SELECT packet_id, ts, target, flow, h[5].number AS request_id, h[6].number AS error_status,
       h[7].number AS error_index, oid, v[11].tag AS value_tag,
       if(value_tag IN (2, 67), v[11].number, NULL) AS int_value, unhex(v[11].content) AS raw_value, reason,
       direction, payload, unhex(e[3].content) AS community, e[3].left_over // 2 AS bytes_after_community,
       v[8].left_over < v[9].left_over AS extra_content
FROM judged LEFT JOIN wire_oids o ON o.content = v[10].content
