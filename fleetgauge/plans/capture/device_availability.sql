SELECT target, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS polls,
       count(*) FILTER (outcome = 'ok') AS ok_polls, count(*) FILTER (outcome = 'malformed') AS malformed_polls,
       count(*) FILTER (outcome = 'exhausted') AS exhausted_polls, count(*) FILTER (attempts > 1) AS retried_polls,
       ok_polls / polls AS availability
FROM device_polls
GROUP BY target, hour_start
