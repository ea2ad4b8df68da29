SELECT packet_id, ts, target, flow, request_id, error_status, error_index, oid, value_tag, int_value, raw_value, reason
FROM wire_messages
WHERE direction = 'response'
