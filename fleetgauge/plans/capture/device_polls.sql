-- The polls whose target is in the inventory.
SELECT * FROM retry_resolve SEMI JOIN devices USING (target)
