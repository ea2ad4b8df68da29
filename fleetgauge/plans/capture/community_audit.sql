WITH configured AS (
    SELECT target, encode(coalesce(community, 'public')) AS own FROM targets SEMI JOIN devices USING (config_id)
)
SELECT c.target, own = 'public' AS configured_default, count(packet_id) AS requests,
       count(*) FILTER (community = 'public') AS default_requests,
       count(*) FILTER (community != own) AS foreign_requests, count(DISTINCT community) AS communities
FROM configured c
LEFT JOIN wire_messages q ON q.target = c.target AND direction = 'request' AND reason IS NULL
GROUP BY c.target, own
