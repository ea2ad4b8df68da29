SELECT poll_id, g.* EXCLUDE (packet_id)
FROM retry_resolve JOIN planned_series USING (target, oid) JOIN reply_gauges g ON g.packet_id = reply_packet_id
WHERE outcome = 'ok'
