-- capture_to_collector without its bodies, whose spelling is free.
WITH posts AS (
    SELECT p.* EXCLUDE (endpoint_url), host, u.port, path, time_unix_nano // 1000000000 % 20 AS phase
    FROM captured_points p JOIN split_urls u USING (endpoint_url)
)
SELECT * EXCLUDE (phase),
       CASE phase WHEN 0 THEN 'HTTP/1.1 503 Service Unavailable' WHEN 1 THEN NULL
                  WHEN 2 THEN 'HTTP/1.1 204 No Content' ELSE 'HTTP/1.1 200 OK' END AS status_line,
       CASE phase WHEN 0 THEN 503 WHEN 1 THEN -1 WHEN 2 THEN 204 ELSE 200 END AS status, phase >= 2 AS ok
FROM posts
