WITH collectors AS (
    SELECT endpoint_url, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || ':' || port AS collector
    FROM split_urls
), marked AS (
    SELECT *, count(*) FILTER (ok) OVER posts AS successes, lead(ts) OVER posts AS next_ts
    FROM delivery_classify JOIN collectors USING (endpoint_url)
    WINDOW posts AS (PARTITION BY collector ORDER BY ts, receipt_id)
), outages AS (
    SELECT collector, first(receipt_id ORDER BY ts, receipt_id) AS outage_id, min(ts) AS start_ts,
           last(next_ts ORDER BY ts, receipt_id) AS recovered_ts
    FROM marked
    WHERE NOT ok
    GROUP BY collector, successes
    HAVING count(*) >= 3
)
SELECT sample_id, target, ts, outage_id, status, ok
FROM samples_to_gauges
JOIN otlp_deliver USING (sample_id, target)
JOIN devices USING (target)
JOIN collectors USING (endpoint_url)
JOIN outages USING (collector)
WHERE ts >= start_ts - INTERVAL 5 MINUTE AND ts < recovered_ts
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY start_ts, outage_id) = 1
