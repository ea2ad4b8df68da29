WITH marked AS (
    SELECT a.*, coalesce(retries, 2)::BIGINT + 1 AS allowed,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY target, request_id, oid ORDER BY ts, packet_id))
               <= coalesce(timeout_ms, 1000)::BIGINT * 2000 AS is_retry
    FROM attempt_match a LEFT JOIN devices USING (target)
), counted AS (
    SELECT *, count(*) FILTER (is_retry IS NOT TRUE)
                  OVER (PARTITION BY target, request_id, oid ORDER BY ts, packet_id) AS poll_no
    FROM marked
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY target, request_id, oid, poll_no ORDER BY ts, packet_id) AS n,
           n <= allowed AND outcome IN ('ok', 'malformed') AS decides
    FROM counted
)
SELECT arg_min(packet_id, n) AS poll_id, target, request_id, oid, min(ts) AS ts,
       coalesce(min(n) FILTER (decides), count(*) FILTER (n <= allowed))::INT AS attempts,
       coalesce(arg_min(outcome, n) FILTER (decides), 'exhausted') AS outcome,
       arg_min(reply_packet_id, n) FILTER (decides) AS reply_packet_id
FROM numbered
GROUP BY target, request_id, oid, poll_no
