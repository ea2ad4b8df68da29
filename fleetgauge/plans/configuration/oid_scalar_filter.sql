SELECT list_id, line_no, oid FROM oid_list_validate WHERE reason IS NULL OR reason = 'over_limit'
