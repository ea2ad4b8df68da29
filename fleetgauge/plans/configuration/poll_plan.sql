SELECT target, port, position, oid FROM devices JOIN oid_list_cap USING (list_id)
