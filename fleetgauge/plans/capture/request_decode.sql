SELECT packet_id, ts, target, flow, request_id, oid, reason FROM wire_messages WHERE direction = 'request'
