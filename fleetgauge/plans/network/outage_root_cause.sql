WITH RECURSIVE parents AS (
    SELECT o.outage_id, o.target, first(p.outage_id ORDER BY p.start_ts, p.outage_id) AS parent
    FROM device_outages o
    JOIN uplink_tree USING (target)
    LEFT JOIN device_outages p
      ON p.target = uplink
     AND o.start_ts < coalesce(p.recovered_ts, 'infinity') AND p.start_ts < coalesce(o.recovered_ts, 'infinity')
    GROUP BY o.outage_id, o.target
), descent AS (
    SELECT outage_id, outage_id AS cause_outage_id, target AS cause_target, 0 AS hops FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.outage_id, cause_outage_id, cause_target, hops + 1 FROM descent d JOIN parents p ON parent = d.outage_id
)
SELECT * EXCLUDE (parent) FROM parents LEFT JOIN descent USING (outage_id)
