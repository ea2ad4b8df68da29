SELECT kind, item, count(*) AS n_rows
FROM (SELECT 'target' AS kind, target AS item FROM samples UNION ALL SELECT 'oid', oid FROM samples)
WHERE item IS NOT NULL
GROUP BY kind, item
HAVING n_rows >= 0.005 * (SELECT count(*) FROM samples)
