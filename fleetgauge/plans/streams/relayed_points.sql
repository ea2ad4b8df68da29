-- collector_log_relay without its bodies, whose spelling is free.
WITH lines AS (
    SELECT log_id, line_no, regexp_full_match(line, '[^ ]+ [^ ]+ len=[0-9]{1,18}') AS is_header,
           regexp_extract(line,
               '^[^ ]+ - - \[(\d\d/[A-Z][a-z]{2}/\d{4} \d\d:\d\d:\d\d)\] "POST [^ ]+ HTTP/1\.1" (\d{3}) -$',
               ['stamp', 'status']) AS access,
           if(try_strptime(access['stamp'], '%d/%b/%Y %H:%M:%S') IS NULL, NULL, access['status'])::INT AS answer
    FROM collector_log
), accepted AS (
    SELECT DISTINCT target, name, unit, if(value = 0, 0, value) AS value, time_unix_nano,
           (time_unix_nano % 20000000000 + 20000000000) % 20000000000 // 1000000000 AS phase
    FROM collector_log_ingest p
    ASOF JOIN (SELECT * FROM lines WHERE is_header OR answer IS NOT NULL) d
      ON p.log_id = d.log_id AND p.line_no < d.line_no
    WHERE answer BETWEEN 200 AND 299 AND name IS NOT NULL AND value IS NOT NULL AND time_unix_nano IS NOT NULL
)
SELECT * EXCLUDE (phase), CASE phase WHEN 0 THEN 503 WHEN 1 THEN -1 WHEN 2 THEN 204 ELSE 200 END AS status,
       phase >= 2 AS ok
FROM accepted
