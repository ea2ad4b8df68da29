WITH numbers AS (
    SELECT target, unnest(generate_series(1, max(attempts)))::INT AS attempt_no FROM device_polls GROUP BY target
)
SELECT target, attempt_no, count(*) FILTER (attempts >= attempt_no) AS reached,
       count(*) FILTER (outcome = 'ok' AND attempts = attempt_no) AS won,
       count(*) FILTER (outcome = 'ok' AND attempts <= attempt_no) / count(*) AS cumulative_share
FROM numbers JOIN device_polls USING (target)
GROUP BY target, attempt_no
