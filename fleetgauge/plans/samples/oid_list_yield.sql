WITH seen AS (
    SELECT target, oid, bool_or(value_tag IN (2, 4, 67)) AS yields
    FROM samples
    WHERE value_tag IS NOT NULL
    GROUP BY target, oid
)
SELECT list_id, min(position) AS position, oid, count(DISTINCT target) AS devices,
       count(DISTINCT seen.target) AS answering, count(DISTINCT target) FILTER (yields) AS yielding,
       count(*) - yielding AS wasted_polls
FROM poll_plan JOIN devices USING (target) LEFT JOIN seen USING (target, oid)
GROUP BY list_id, oid
