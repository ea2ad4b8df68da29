SELECT * EXCLUDE (candidate_ms) FROM judged_attempts WHERE candidate_ms IS NULL
