SELECT endpoint_url, time_bucket(INTERVAL 5 MINUTE, ts) - back * INTERVAL 5 MINUTE AS window_start, count(*) AS posts,
       count(*) FILTER (NOT ok) AS failed_posts, sum(n_points) FILTER (NOT ok)::BIGINT AS failed_points
FROM delivery_classify, range(2) windows(back)
GROUP BY ALL
HAVING posts >= 5 AND failed_posts > posts / 5
