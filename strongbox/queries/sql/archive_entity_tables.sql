WITH tk AS (
  SELECT tenant_id AS entity_id, min(closed_at) AS created_at
  FROM tenants
  WHERE status = 'closed' AND tenant_id IS NOT NULL
    AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
  GROUP BY tenant_id),
o AS (SELECT DISTINCT r.tenant_id, r.table_name FROM table_registry r JOIN tk k ON r.tenant_id = k.entity_id
      WHERE r.table_name IS NOT NULL)
SELECT table_name, count(*)::BIGINT AS n_owners, 'missing' AS status, NULL::BIGINT AS n_rows FROM o GROUP BY table_name
