SELECT a.packet_id, reply_packet_id, a.target, r.oid != q.oid AS oid_differs,
       r.community != q.community AS community_differs, r.error_status != 0 AS agent_error, r.extra_content
FROM attempt_match a
JOIN wire_messages q ON q.packet_id = a.packet_id
JOIN wire_messages r ON r.packet_id = reply_packet_id
WHERE outcome = 'ok' AND (oid_differs OR community_differs OR agent_error OR r.extra_content)
