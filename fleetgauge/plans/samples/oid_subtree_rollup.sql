WITH parsed AS (
    SELECT target, list_transform(string_split(oid, '.'), lambda a: try_cast(a AS UINTEGER)) AS arcs
    FROM distinct_samples
    WHERE regexp_full_match(oid, '[0-9]+(\.[0-9]+)*') AND len(arcs) <= 64 AND list_count(arcs) = len(arcs)
), spread AS (
    SELECT *, generate_subscripts(arcs, 1)::INT AS n_arcs FROM parsed
)
SELECT array_to_string(arcs[1:n_arcs], '.') AS subtree, n_arcs, count(*) AS n_samples,
       count(DISTINCT arcs) AS n_oids, count(DISTINCT target) AS n_targets
FROM spread
GROUP BY subtree, n_arcs
