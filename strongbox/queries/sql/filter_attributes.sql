SELECT tenant_id, plan, region FROM tenants
WHERE plan = 'enterprise' AND region = 'eu-west'
