SELECT target, name, unit, value, make_timestamptz(time_unix_nano // 1000) AS ts, time_unix_nano
FROM collector_log_ingest
