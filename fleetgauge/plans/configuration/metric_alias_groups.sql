WITH RECURSIVE named AS (
    SELECT DISTINCT oid, name FROM mapping_first_wins WHERE name != ''
), links AS (
    SELECT DISTINCT a.oid, b.oid AS other FROM named a JOIN named b USING (name)
), reach AS (
    SELECT oid AS origin, oid FROM links GROUP BY oid HAVING oid = min(other)
    UNION
    SELECT origin, other FROM reach JOIN links USING (oid) WHERE origin < other
), groups AS (
    SELECT oid, min(origin) AS group_oid FROM reach GROUP BY oid
), sizes AS (
    SELECT group_oid, count(DISTINCT oid) AS n_oids, count(DISTINCT name) AS n_names
    FROM groups JOIN named USING (oid) GROUP BY group_oid
)
SELECT oid, group_oid, n_oids, n_names FROM groups JOIN sizes USING (group_oid)
