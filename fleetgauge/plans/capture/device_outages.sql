WITH marked AS (
    SELECT *, count(*) FILTER (outcome != 'exhausted') OVER history AS answers, lead(ts) OVER history AS next_ts
    FROM device_polls
    WINDOW history AS (PARTITION BY target ORDER BY ts, poll_id)
)
SELECT first(poll_id ORDER BY ts, poll_id) AS outage_id, target, min(ts) AS start_ts, max(ts) AS last_ts,
       count(*) AS polls, last(next_ts ORDER BY ts, poll_id) AS recovered_ts
FROM marked
WHERE outcome = 'exhausted'
GROUP BY target, answers
HAVING polls >= 3
