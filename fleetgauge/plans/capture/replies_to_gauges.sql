SELECT * FROM reply_gauges SEMI JOIN planned_series USING (target, oid)
