-- Every usable collector URL of the inventory and the receipts, split into its parts.
WITH urls AS (
    SELECT endpoint_url, left(endpoint_url, instr(endpoint_url, '://') - 1) AS scheme,
           substr(endpoint_url, instr(endpoint_url, '://') + 3) AS rest
    FROM (SELECT endpoint_url FROM targets UNION SELECT endpoint_url FROM receipts)
    WHERE contains(endpoint_url, '://')
), parts AS (
    SELECT endpoint_url, scheme,
           regexp_extract(rest, '^[^:/]*') AS host,
           CASE WHEN rest[length(host) + 1] = ':'
                THEN try_cast(regexp_extract(rest, ':[\t-\r ]*([+-]?[0-9]*)', 1) AS INT)
                WHEN scheme = 'https' THEN 443 ELSE 80 END AS port,
           if(contains(rest, '/'), substr(rest, instr(rest, '/')), '/') AS path
    FROM urls
)
SELECT *, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_host
FROM parts
WHERE strlen(scheme) <= 7 AND strlen(host) BETWEEN 1 AND 255 AND port BETWEEN 1 AND 65535 AND strlen(path) <= 511
