SELECT sample_id, target, oid, name, unit, value, ts, time_unix_nano
FROM gauge_value JOIN planned_series USING (target, oid) JOIN series_labels USING (target, oid, value_tag)
