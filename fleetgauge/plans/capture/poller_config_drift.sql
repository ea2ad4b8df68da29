WITH marked AS (
    SELECT a.*, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY target, request_id, oid ORDER BY ts, packet_id))
                    <= timeout_ms::BIGINT * 2000 AS is_retry
    FROM attempt_match a JOIN devices USING (target)
), counted AS (
    SELECT *, count(*) FILTER (is_retry IS NOT TRUE)
                  OVER (PARTITION BY target, request_id, oid ORDER BY ts, packet_id) AS poll_no
    FROM marked
), single AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY target, request_id, oid, poll_no, ts ORDER BY packet_id) = 1
), steps AS (
    SELECT target, oid, regexp_replace(first_value(flow) OVER poll, ':[^:]*$', '') AS address,
           row_number() OVER poll AS n,
           if(outcome = 'timeout', epoch_us(lead(ts) OVER poll) - epoch_us(ts), NULL) AS wait_us
    FROM single
    WINDOW poll AS (PARTITION BY target, request_id, oid, poll_no ORDER BY ts)
), pollers AS (
    SELECT target, address, count(*) FILTER (n = 1) AS polls, (max(n) - 1)::INT AS seen_retries,
           list_sort(list(wait_us), 'ASC', 'NULLS LAST')[(count(wait_us) + 1) // 2] AS seen_timeout_us,
           count(DISTINCT oid) FILTER (planned IS NULL) AS extra_oids,
           (SELECT count(*) FROM planned_series p WHERE p.target = steps.target)
               - count(DISTINCT oid) FILTER (planned IS NOT NULL) AS missing_oids
    FROM steps JOIN poller_audit USING (address) LEFT JOIN planned_series USING (target, oid)
    WHERE NOT suspect
    GROUP BY target, address
)
SELECT pollers.*,
       extra_oids > 0 OR missing_oids > 0 OR seen_retries > retries
           OR coalesce(seen_timeout_us NOT BETWEEN timeout_ms::BIGINT * 900 AND timeout_ms::BIGINT * 1100, false)
           AS drifted
FROM pollers JOIN devices USING (target)
