WITH steps AS (
    SELECT regexp_replace(flow, ':[^:]*$', '') AS address,
           request_id::HUGEINT - lag(request_id) OVER asked AS step, oid != lag(oid) OVER asked AS other_oid
    FROM request_decode
    WHERE reason IS NULL AND target IS NOT NULL AND flow IS NOT NULL
    WINDOW asked AS (PARTITION BY address, target ORDER BY ts, packet_id)
)
SELECT address, count(*) AS compared, count(*) FILTER (step = 0) AS reused,
       count(*) FILTER (step BETWEEN 1 AND 100) AS stepped, 2 * (reused + stepped) > compared AS guessable
FROM steps
WHERE step != 0 OR other_oid
GROUP BY address
