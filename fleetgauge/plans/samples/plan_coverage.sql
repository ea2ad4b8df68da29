WITH seen AS (
    SELECT target, oid, count(*) AS n, max(ts) AS last_ts
    FROM distinct_samples WHERE target IS NOT NULL AND oid IS NOT NULL GROUP BY target, oid
)
SELECT target, oid, CASE WHEN n IS NULL THEN 'missing' WHEN planned THEN 'reporting' ELSE 'unplanned' END AS state,
       coalesce(n, 0) AS n_samples, last_ts
FROM seen FULL JOIN planned_series USING (target, oid)
