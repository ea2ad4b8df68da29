WITH events(stage, reason, target, oid, ts) AS (
    SELECT 'sample', reason, target, oid, ts FROM sample_quarantine
    UNION ALL SELECT 'config', reason, target, NULL, NULL FROM target_resolve WHERE reason IS NOT NULL
    UNION ALL SELECT 'reply', reason, target, NULL, ts FROM response_quarantine
    UNION ALL SELECT 'poll', outcome, target, oid, ts FROM retry_resolve WHERE outcome != 'ok'
    UNION ALL SELECT 'export', 'status_' || status, target, NULL, ts FROM delivery_classify WHERE NOT ok
)
SELECT stage, reason, coalesce(target, '') AS target, coalesce(oid, '') AS oid, count(*) AS failures,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM events
GROUP BY 1, 2, 3, 4
