-- Each attempt under its own timeout (null candidate_ms) and under each candidate timeout.
WITH requests AS (
    SELECT q.*, candidate_ms, coalesce(candidate_ms, timeout_ms, 1000)::BIGINT * 1000 AS timeout_us
    FROM request_decode q LEFT JOIN devices USING (target), unnest([NULL, 250, 500, 1000, 2000, 5000]) c(candidate_ms)
    WHERE reason IS NULL AND q.target IS NOT NULL AND flow IS NOT NULL
)
SELECT q.packet_id, q.ts, q.target, q.flow, q.request_id, q.oid,
       CASE WHEN r.packet_id IS NULL THEN 'timeout' WHEN r.request_id != q.request_id THEN 'id_mismatch'
            WHEN r.reason IS NOT NULL THEN 'malformed' ELSE 'ok' END AS outcome,
       r.packet_id AS reply_packet_id, epoch_us(r.ts) - epoch_us(q.ts) AS latency_us, candidate_ms
FROM requests q
LEFT JOIN response_decode r
  ON r.target = q.target AND r.flow = q.flow AND r.ts >= q.ts AND epoch_us(r.ts) <= epoch_us(q.ts) + timeout_us
QUALIFY row_number() OVER (PARTITION BY q.packet_id, candidate_ms ORDER BY r.ts, r.packet_id) = 1
