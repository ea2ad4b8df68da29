SELECT mapping_id, oid, entry_no, name, unit, count(*) OVER same_key - 1 AS shadowed
FROM mapping_scan
WHERE reason IS NULL
WINDOW same_key AS (PARTITION BY mapping_id, oid)
QUALIFY entry_no = min(entry_no) OVER same_key
