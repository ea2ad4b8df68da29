WITH lines AS (
    SELECT DISTINCT *, status_line[instr(status_line, ' ') + 1:] AS rest,
           regexp_extract(rest, '^[\t-\r ]*([+-]?[0-9]+)', 1) AS digits
    FROM receipts
)
SELECT receipt_id, ts, target, endpoint_url, n_points,
       CASE WHEN starts_with(status_line, 'HTTP/') AND strlen(status_line) >= 12 AND contains(status_line, ' ')
                 AND strlen(rest) >= 3
            THEN if(digits = '', 0, coalesce(try_cast(digits AS INT), -1)) ELSE -1 END AS status,
       status BETWEEN 200 AND 299 AS ok
FROM lines
