SELECT * FROM tenants
