SELECT if(contains(flow, ':'), flow[1:length(flow) - instr(reverse(flow), ':')], flow) AS address,
       count(*) AS requests, count(reason) AS bad_requests,
       count(*) FILTER (reason IS NULL AND planned IS NULL) AS unplanned_requests,
       count(DISTINCT target) AS n_targets, min(ts) AS first_ts, max(ts) AS last_ts,
       bad_requests + unplanned_requests > requests / 2 AS suspect
FROM request_decode LEFT JOIN planned_series USING (target, oid)
WHERE flow IS NOT NULL
GROUP BY address
