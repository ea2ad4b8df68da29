SELECT oid, value_tag, count(*) AS n_samples,
       count(*) FILTER (value_tag NOT IN (2, 4, 67)) AS dropped,
       count(*) FILTER (value_tag IN (2, 4, 67) AND number IS NULL) AS defaulted,
       count(*) FILTER (NOT isfinite(number)) AS non_finite,
       count(*) FILTER (isfinite(number) AND number != printf('%.9e', number)::DOUBLE) AS rounded
FROM distinct_samples LEFT JOIN sample_numbers USING (sample_id, target, oid, value_tag)
WHERE target IS NOT NULL AND oid IS NOT NULL AND value_tag IS NOT NULL
GROUP BY oid, value_tag
