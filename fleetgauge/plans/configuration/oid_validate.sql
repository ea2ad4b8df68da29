SELECT list_id, line_no, line, oid, n_arcs, if(reason = 'invalid_oid', reason, NULL) AS reason
FROM oid_list_scan JOIN oid_list_validate USING (list_id, line_no)
