-- The inventory rows in force.
SELECT * EXCLUDE (reason) FROM target_resolve WHERE reason IS NULL
