WITH points AS (
    SELECT *, count(DISTINCT oid) OVER (PARTITION BY name, target) AS own_oids FROM samples_to_gauges
)
SELECT name, count(*) AS points, count(DISTINCT oid) AS n_oids, count(DISTINCT unit) AS n_units,
       count(DISTINCT target) AS devices, count(DISTINCT target) FILTER (own_oids > 1) AS colliding_devices
FROM points
GROUP BY name
HAVING n_oids > 1 OR n_units > 1
