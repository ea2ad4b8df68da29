SELECT * FROM retry_resolve
