-- DuckDB also accepts trailing commas and bare NaN or Infinity, so those are ruled out by hand.
WITH objects AS (
    SELECT mapping_id, content FROM mapping_files
    WHERE try(json_type(content)) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(content, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
), members AS (
    SELECT mapping_id, row_number() OVER (PARTITION BY mapping_id ORDER BY m.id)::INT AS entry_no,
           m.key AS oid, m.value AS entry, m.type
    FROM objects, json_each(content) m
), fields AS (
    SELECT mapping_id, entry_no, f.id, f.key, f.type, f.value ->> '$' AS text
    FROM members, json_each(entry) f
    WHERE f.key IN ('name', 'unit', 'type')
), good AS (
    SELECT mapping_id FROM objects
    EXCEPT SELECT mapping_id FROM members WHERE type != 'OBJECT'
    EXCEPT SELECT mapping_id FROM fields WHERE type != 'VARCHAR'
)
SELECT mapping_id, entry_no, oid,
       coalesce(arg_max(text, id) FILTER (key = 'name'), '') AS name,
       coalesce(arg_max(text, id) FILTER (key = 'unit'), '') AS unit,
       NULL::VARCHAR AS reason
FROM members JOIN good USING (mapping_id) LEFT JOIN fields USING (mapping_id, entry_no)
GROUP BY mapping_id, entry_no, oid
UNION ALL
SELECT mapping_id, 0, NULL, NULL, NULL, 'invalid_mapping' FROM mapping_files ANTI JOIN good USING (mapping_id)
