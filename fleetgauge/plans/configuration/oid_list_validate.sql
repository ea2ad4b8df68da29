WITH parsed AS (
    SELECT list_id, line_no, list_transform(string_split(line, '.'), lambda a: try_cast(a AS UINTEGER)) AS arcs,
           regexp_full_match(line, '[0-9]+(\.[0-9]+)*') AND len(arcs) <= 64 AND list_count(arcs) = len(arcs) AS sound,
           CASE WHEN NOT sound THEN 'invalid_oid' WHEN arcs[-1] != 0 THEN 'not_scalar' END AS fault
    FROM oid_list_scan
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY list_id, fault ORDER BY line_no) AS place FROM parsed
)
SELECT list_id, line_no, if(sound, array_to_string(arcs, '.'), NULL) AS oid, if(sound, len(arcs), NULL)::INT AS n_arcs,
       if(fault IS NULL AND place <= 128, place, NULL)::INT AS position,
       coalesce(fault, if(place > 128, 'over_limit', NULL)) AS reason
FROM numbered
