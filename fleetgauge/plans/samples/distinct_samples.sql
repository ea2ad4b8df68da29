-- Each sample once, with its time of arrival where it has no other.
SELECT DISTINCT * REPLACE (coalesce(ts, received_at) AS ts) FROM samples
