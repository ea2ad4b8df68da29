-- The number that each text value of a sample or a reply starts with; null if there is none.
WITH texts AS (
    SELECT raw_value, lower(regexp_replace(raw_value[1:127]::VARCHAR, '^( |\\x0[9A-D])*', '')) AS text
    FROM (SELECT raw_value FROM samples WHERE value_tag = 4
          UNION SELECT raw_value FROM response_decode WHERE value_tag = 4)
), parts AS (
    SELECT raw_value, if(text[1] = '-', -1, 1) AS sign, regexp_replace(text, '^[+-]', '') AS body,
           regexp_extract(body, '^0x([0-9a-f]*)\.?([0-9a-f]*)(?:p([+-]?[0-9]+))?', ['whole', 'fraction', 'power']) AS h,
           h['whole'] || h['fraction'] AS digits
    FROM texts
)
SELECT raw_value,
       sign * CASE
           WHEN body LIKE 'inf%' THEN 'inf'::DOUBLE
           WHEN body LIKE 'nan%' THEN 'nan'::DOUBLE
           WHEN digits != '' THEN
               list_sum([('0x' || digits[-i])::INT * pow(16, i - 1) FOR i IN generate_series(1, length(digits))])
               * pow(2, coalesce(try_cast(h.power AS DOUBLE), 0) - 4 * length(h.fraction))
           ELSE try_cast(regexp_extract(body, '^([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?') AS DOUBLE)
       END AS number
FROM parts
