-- Each encoded OID of the capture as dotted text.
WITH octets AS (
    SELECT content, i, ('0x' || content[2 * i - 1:2 * i])::BIGINT AS octet
    FROM (SELECT DISTINCT content FROM wire_elements WHERE step = 10), generate_series(1, length(content) // 2) s(i)
), placed AS (
    SELECT *, count(*) FILTER (octet < 128) OVER (PARTITION BY content ORDER BY i) + (octet >= 128)::INT AS arc_no
    FROM octets WHERE i > 1
), arcs AS (
    SELECT content, arc_no,
           list_reduce(list(octet % 128 ORDER BY i), lambda a, b: (a * 128 + b) % 4294967296)::VARCHAR AS arc
    FROM placed WHERE arc_no <= 62 GROUP BY content, arc_no
    UNION ALL
    SELECT content, 0, octet // 40 || '.' || octet % 40 FROM octets WHERE i = 1
)
SELECT content, string_agg(arc, '.' ORDER BY arc_no) AS oid FROM arcs GROUP BY content
