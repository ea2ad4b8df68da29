SELECT sample_id, target, oid, name AS map_name, unit AS map_unit
FROM distinct_samples JOIN devices USING (target) LEFT JOIN mapping_first_wins USING (mapping_id, oid)
