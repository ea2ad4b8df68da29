SELECT sample_id, target, oid, value_tag, ts FROM distinct_samples SEMI JOIN planned_series USING (target, oid)
