SELECT config_id, target, scheme, host, u.port, path, if(host IS NULL, 'invalid_endpoint', NULL) AS reason
FROM targets LEFT JOIN split_urls u USING (endpoint_url)
