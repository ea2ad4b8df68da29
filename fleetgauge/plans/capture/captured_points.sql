-- capture_to_otlp without its bodies, whose spelling is free.
SELECT poll_id, target, endpoint_url, oid, name, unit, printf('%.9e', value)::DOUBLE AS as_double, time_unix_nano
FROM capture_to_gauges JOIN devices USING (target)
