WITH polls AS (
    SELECT *, count(*) OVER (PARTITION BY target)::HUGEINT AS per_cycle FROM poll_plan_build
)
SELECT translate(collector_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS collector_host,
       collector_port, count(DISTINCT target) AS devices, count(*) AS planned_polls,
       sum(1 / interval_s) AS points_per_s,
       count(DISTINCT target) FILTER (per_cycle * (retries::BIGINT + 1) * timeout_ms > interval_s::BIGINT * 1000)
           AS overrun_devices
FROM polls
GROUP BY 1, 2
