-- The leading elements of each datagram that are as SNMP demands, numbered from 1 in wire order.
WITH RECURSIVE layout(step, wanted, least, most, nests) AS (
    VALUES (1, '30', 0, NULL, true), (2, '02', 1, 8, false), (3, '04', 0, NULL, false), (4, NULL, 0, NULL, true),
           (5, '02', 1, 8, false), (6, '02', 1, 8, false), (7, '02', 1, 8, false), (8, '30', 0, NULL, true),
           (9, '30', 0, NULL, true), (10, '06', 1, NULL, false), (11, NULL, 0, NULL, false)
), walk(packet_id, step, tag, content, left_over, rest) AS (
    SELECT DISTINCT packet_id, 0, '', '', 0::BIGINT, hex(payload) FROM packets
    UNION ALL
    SELECT packet_id, step, head, left(body, 2 * size), length(body) - 2 * size, if(nests, body, body[2 * size + 1:])
    FROM (
        SELECT packet_id, layout.*, rest[1:2] AS head, try_cast('0x' || rest[3:4] AS INT) AS lead,
               greatest(lead - 128, 0) AS width, rest[5 + 2 * width:] AS body,
               if(lead < 128, lead, try_cast('0x' || rest[5:4 + 2 * width] AS INT))::BIGINT AS size,
               length(rest) // 2 AS available
        FROM walk JOIN layout ON layout.step = walk.step + 1
    )
    WHERE width <= 8 AND 2 + width + size <= available AND size BETWEEN least AND coalesce(most, size)
      AND head = coalesce(wanted, head)
)
SELECT packet_id, step, ('0x' || tag)::INT AS tag, content, left_over,
       if(length(content) BETWEEN 2 AND 16,
          try_cast('0x' || content AS UBIGINT) - if(content >= '8', 1::HUGEINT << 4 * length(content), 0),
          0)::BIGINT AS number
FROM walk
WHERE step > 0
