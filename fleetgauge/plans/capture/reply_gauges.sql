-- The gauge point that each convertible reply of a device would give.
SELECT packet_id, target, oid, name, unit,
       CASE value_tag WHEN 2 THEN int_value::DOUBLE WHEN 67 THEN int_value::DOUBLE * 10
                      ELSE coalesce(number, 0) END AS value,
       ts, epoch_us(ts) * 1000 AS time_unix_nano
FROM response_decode JOIN series_labels USING (target, oid, value_tag) LEFT JOIN text_numbers USING (raw_value)
WHERE value_tag IN (2, 4, 67)
