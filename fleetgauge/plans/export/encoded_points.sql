-- otlp_encode without its bodies, whose spelling is free.
SELECT sample_id, target, name, unit, printf('%.9e', value)::DOUBLE AS as_double, time_unix_nano
FROM samples_to_gauges
