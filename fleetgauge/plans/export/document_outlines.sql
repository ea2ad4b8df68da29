-- otlp_encode_batched without its bodies, whose spelling is free.
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY target ORDER BY ts, sample_id) + 499) // 500 AS doc_no
    FROM samples_to_gauges
)
SELECT target, doc_no, count(*)::INT AS n_points, count(DISTINCT (name, unit))::INT AS n_metrics,
       min(time_unix_nano) AS first_nano, max(time_unix_nano) AS last_nano
FROM placed
GROUP BY target, doc_no
