SELECT * EXCLUDE (ts) FROM replies_to_gauges
