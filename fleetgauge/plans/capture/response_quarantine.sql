SELECT packet_id, ts, target, reason, octet_length(payload)::INT AS payload_len
FROM wire_messages
WHERE direction = 'response' AND reason IS NOT NULL
