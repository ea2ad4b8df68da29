SELECT r.packet_id, r.target, r.ts,
       CASE WHEN a.packet_id IS NULL THEN 'unsolicited' WHEN outcome = 'timeout' THEN 'late' ELSE 'surplus' END AS kind,
       a.packet_id AS request_packet_id, epoch_us(r.ts) - epoch_us(a.ts) AS delay_us
FROM response_decode r
ANTI JOIN attempt_match used ON used.reply_packet_id = r.packet_id
LEFT JOIN attempt_match a
  ON a.target = r.target AND a.flow = r.flow AND a.ts <= r.ts AND a.ts >= r.ts - INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY r.packet_id ORDER BY a.ts DESC, a.packet_id DESC) = 1
