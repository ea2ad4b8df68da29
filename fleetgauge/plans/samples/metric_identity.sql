SELECT * FROM series_labels SEMI JOIN gauge_value USING (target, oid, value_tag)
