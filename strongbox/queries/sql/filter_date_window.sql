SELECT tenant_id, created_at FROM tenants
WHERE created_at BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
