SELECT list_id, position, oid FROM oid_list_validate WHERE reason IS NULL
