-- The samples of a convertible type with the number they report, which may be null.
SELECT sample_id, target, oid, value_tag, ts, received_at,
       CASE value_tag WHEN 2 THEN int_value::DOUBLE WHEN 67 THEN int_value::DOUBLE * 10 ELSE number END AS number
FROM distinct_samples LEFT JOIN text_numbers USING (raw_value)
WHERE value_tag IN (2, 4, 67) AND target IS NOT NULL AND oid IS NOT NULL
