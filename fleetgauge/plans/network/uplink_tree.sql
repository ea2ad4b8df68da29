WITH RECURSIVE reported AS (
    SELECT target, first(raw_value ORDER BY ts DESC, sample_id DESC) AS raw_value
    FROM samples
    WHERE oid = '1.3.6.1.4.1.32473.1.2.0' AND value_tag = 4 AND ts IS NOT NULL AND raw_value IS NOT NULL
    GROUP BY target
), links AS (
    SELECT d.target, up.target AS uplink
    FROM devices d LEFT JOIN reported USING (target) LEFT JOIN devices up ON encode(up.target) = raw_value
), descent AS (
    SELECT target, target AS root, 0 AS depth FROM links WHERE uplink IS NULL
    UNION ALL
    SELECT l.target, root, depth + 1 FROM descent d JOIN links l ON l.uplink = d.target
)
SELECT * FROM links LEFT JOIN descent USING (target)
