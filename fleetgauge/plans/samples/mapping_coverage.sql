WITH unnamed AS (
    SELECT coalesce(mapping_id, '') AS mapping_id, oid, target, entry_no
    FROM samples_to_gauges JOIN devices USING (target) LEFT JOIN mapping_first_wins m USING (mapping_id, oid)
    WHERE coalesce(m.name, '') = ''
)
SELECT mapping_id, oid,
       CASE WHEN mapping_id = '' THEN 'no_mapping'
            WHEN mapping_id NOT IN (SELECT mapping_id FROM mapping_files) THEN 'file_missing'
            WHEN mapping_id IN (SELECT mapping_id FROM mapping_scan WHERE reason IS NOT NULL) THEN 'file_invalid'
            WHEN entry_no IS NULL THEN 'no_entry' ELSE 'empty_name' END AS cause,
       count(*) AS points, count(DISTINCT target) AS devices
FROM unnamed
GROUP BY mapping_id, oid, entry_no
