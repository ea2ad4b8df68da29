WITH lines AS (
    SELECT *, max(line_no) FILTER (regexp_full_match(line, '[^ ]+ [^ ]+ len=[0-9]{1,18}'))
                  OVER (PARTITION BY log_id ORDER BY line_no) AS header_no,
           regexp_extract(line,
               '^[^ ]+ - - \[(\d\d/[A-Z][a-z]{2}/\d{4} \d\d:\d\d:\d\d)\] "POST [^ ]+ HTTP/1\.1" (\d{3}) -$',
               ['stamp', 'status']) AS access,
           try_strptime(access['stamp'], '%d/%b/%Y %H:%M:%S') AT TIME ZONE 'UTC' AS stamp
    FROM collector_log
), records AS (
    SELECT log_id, header_no, string_split(arg_min(line, line_no), ' ') AS header,
           arg_min(strlen(line), line_no) FILTER (line_no > header_no AND line LIKE '{%') AS body_bytes,
           arg_min(stamp, line_no) FILTER (stamp IS NOT NULL) AS logged_ts,
           arg_min(access.status, line_no) FILTER (stamp IS NOT NULL)::INT AS status
    FROM lines
    WHERE header_no IS NOT NULL
    GROUP BY log_id, header_no
)
SELECT log_id, header_no AS line_no, header[1] AS address, header[2] AS path, header[3][5:]::BIGINT AS declared_bytes,
       body_bytes, logged_ts, status, coalesce(body_bytes = declared_bytes AND status IS NOT NULL, false) AS complete
FROM records
