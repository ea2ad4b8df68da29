WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY target, oid ORDER BY ts) AS n FROM reading_store_upsert
), walk(target, oid, n, cause, skipped, kept) AS (
    SELECT target, oid, n, 'first', 0::BIGINT, {n: n, ts: ts, value: value} FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.target, r.oid, r.n,
           CASE WHEN 20 * abs(r.value - kept.value) > abs(kept.value) THEN 'change'
                WHEN r.ts >= kept.ts + INTERVAL 6 HOUR THEN 'heartbeat' END AS why,
           r.n - kept.n - 1, if(why IS NULL, kept, {n: r.n, ts: r.ts, value: r.value})
    FROM walk w JOIN numbered r ON r.target = w.target AND r.oid = w.oid AND r.n = w.n + 1
)
SELECT target, oid, kept.ts, kept.value, cause, skipped FROM walk WHERE cause IS NOT NULL
