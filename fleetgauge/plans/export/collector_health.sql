SELECT coalesce(lower_host, '') AS host, coalesce(port, 0) AS port, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       count(*) AS posts, count(*) FILTER (ok) AS ok_posts,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       posts - ok_posts - client_errors - server_errors AS other_failures,
       coalesce(sum(n_points) FILTER (NOT ok), 0)::BIGINT AS failed_points,
       count(DISTINCT target) FILTER (NOT ok) AS devices_hit
FROM delivery_classify LEFT JOIN split_urls USING (endpoint_url)
GROUP BY 1, 2, 3
