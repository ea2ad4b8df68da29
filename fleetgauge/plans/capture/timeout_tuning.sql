WITH trials AS (
    SELECT target, candidate_ms, count(*) AS attempts, count(*) FILTER (outcome = 'ok') AS ok_attempts
    FROM judged_attempts SEMI JOIN devices USING (target)
    WHERE candidate_ms IS NOT NULL
    GROUP BY target, candidate_ms
)
SELECT t.*,
       t.candidate_ms = min(t.candidate_ms) FILTER (100 * t.ok_attempts >= 99 * longest.ok_attempts)
           OVER (PARTITION BY t.target) AS recommended
FROM trials t JOIN trials longest ON longest.target = t.target AND longest.candidate_ms = 5000
