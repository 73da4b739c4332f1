WITH tk AS (
  SELECT tenant_id AS entity_id, min(closed_at) AS created_at
  FROM tenants
  WHERE status = 'closed' AND tenant_id IS NOT NULL
    AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
  GROUP BY tenant_id),
pk AS (
  SELECT project_id AS entity_id, min(created_at) AS created_at
  FROM projects
  WHERE archived AND project_id IS NOT NULL
    AND created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999999'
  GROUP BY project_id),
gone AS (SELECT DISTINCT tenant_id FROM tenants WHERE region = 'eu-west'),
r AS (
  SELECT 'live' AS place, 'tenants' AS table_name, tenant_id FROM tenants
  UNION ALL SELECT 'live', 'projects', tenant_id FROM projects
  UNION ALL SELECT 'live', 'invoices', tenant_id FROM invoices
  UNION ALL SELECT 'live', 'activity_log', tenant_id FROM activity_log
  UNION ALL SELECT 'live', 'table_registry', tenant_id FROM table_registry
  UNION ALL SELECT 'tenants', 'invoices', tenant_id FROM invoices WHERE tenant_id IN (SELECT entity_id FROM tk)
  UNION ALL SELECT 'tenants', 'projects', tenant_id FROM projects WHERE tenant_id IN (SELECT entity_id FROM tk)
  UNION ALL SELECT 'tenants', 'activity_log', tenant_id FROM activity_log WHERE tenant_id IN (SELECT entity_id FROM tk)
  UNION ALL SELECT 'tenants', 'catalog', entity_id FROM tk
  UNION ALL SELECT 'projects', 'projects', tenant_id FROM projects WHERE project_id IN (SELECT entity_id FROM pk)
  UNION ALL SELECT 'projects', 'activity_log', tenant_id FROM activity_log WHERE project_id IN (SELECT entity_id FROM pk)
  UNION ALL SELECT 'projects', 'catalog', (SELECT min(tenant_id) FROM projects p WHERE p.project_id = entity_id AND p.tenant_id IN (SELECT tenant_id FROM gone)) FROM pk)
SELECT place, table_name, count(*)::BIGINT AS n_before, count(*) FILTER (WHERE tenant_id IN (SELECT tenant_id FROM gone))::BIGINT AS n_erased,
       (count(*) - count(*) FILTER (WHERE coalesce(tenant_id IN (SELECT tenant_id FROM gone), false)))::BIGINT AS n_after
FROM r GROUP BY place, table_name
