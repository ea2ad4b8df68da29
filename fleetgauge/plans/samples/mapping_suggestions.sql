WITH favourites AS (
    SELECT oid, name, unit, count(*) AS agreeing, (sum(count(*)) OVER (PARTITION BY oid))::BIGINT AS files
    FROM mapping_first_wins
    WHERE name != ''
    GROUP BY oid, name, unit
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY count(*) DESC, name, unit) = 1
)
SELECT mapping_id, oid, points, name, unit, agreeing, files,
       EXISTS (SELECT 1 FROM mapping_first_wins own WHERE own.mapping_id = c.mapping_id AND own.name = f.name)
           AS name_taken
FROM mapping_coverage c JOIN favourites f USING (oid)
