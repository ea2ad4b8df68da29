-- DuckDB also accepts trailing commas and bare NaN or Infinity, so those are ruled out by hand.
WITH standard AS (
    SELECT log_id, line_no, try(line -> '$.resourceMetrics[*]') AS items
    FROM collector_log
    WHERE NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
), resources AS (
    SELECT log_id, line_no, [i] AS place, item -> '$.scopeMetrics[*]' AS items,
           json_extract(item, '$.resource.attributes[*]') AS attributes,
           [json_extract(a, '$.value.stringValue') FOR a IN attributes IF (a ->> '$.key') = 'host.name'][1] AS host
    FROM standard, unnest(items) WITH ORDINALITY u(item, i)
), scopes AS (
    SELECT log_id, line_no, place || [i] AS place, item -> '$.metrics[*]' AS items, host
    FROM resources, unnest(items) WITH ORDINALITY u(item, i)
), metrics AS (
    SELECT log_id, line_no, place || [i] AS place, item -> '$.gauge.dataPoints[*]' AS items, host,
           item -> '$.name' AS name, item -> '$.unit' AS unit
    FROM scopes, unnest(items) WITH ORDINALITY u(item, i)
), points AS (
    SELECT log_id, line_no, place || [i] AS place, host, name, unit,
           item -> '$.asDouble' AS number, item -> '$.timeUnixNano' AS nano
    FROM metrics, unnest(items) WITH ORDINALITY u(item, i)
)
SELECT log_id, line_no, row_number() OVER (PARTITION BY log_id, line_no ORDER BY place)::INT AS point_no,
       if(json_type(host) = 'VARCHAR', host ->> '$', NULL) AS target,
       if(json_type(name) = 'VARCHAR', name ->> '$', NULL) AS name,
       if(json_type(unit) = 'VARCHAR', unit ->> '$', '') AS unit,
       if(json_type(number) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (number ->> '$') IN ('NaN', 'Infinity', '-Infinity'),
          try_cast(number ->> '$' AS DOUBLE), NULL) AS value,
       if(json_type(nano) = 'BIGINT' OR regexp_full_match(nano ->> '$', '[0-9]+'),
          try_cast(nano ->> '$' AS BIGINT), NULL) AS time_unix_nano
FROM points
