SELECT packet_id, ts, target, flow, direction,
       payload[1:octet_length(payload) - bytes_after_community - octet_length(community)]
           || encode(repeat('x', octet_length(community)))
           || payload[octet_length(payload) - bytes_after_community + 1:] AS payload,
       community IS NOT NULL AS redacted
FROM wire_messages
