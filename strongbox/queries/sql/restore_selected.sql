WITH tk AS (
  SELECT tenant_id AS entity_id, min(closed_at) AS created_at
  FROM tenants
  WHERE status = 'closed' AND tenant_id IS NOT NULL
    AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
  GROUP BY tenant_id),
sel AS (
  SELECT entity_id FROM tk
  WHERE created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999999'
    AND (entity_id::VARCHAR IN ('1', '10', '007', 'zz-unknown') OR entity_id < 100)),
r AS (
  SELECT 'invoices' AS table_name, tenant_id AS entity_id FROM invoices WHERE tenant_id IN (SELECT entity_id FROM sel)
  UNION ALL SELECT 'projects', tenant_id FROM projects WHERE tenant_id IN (SELECT entity_id FROM sel)
  UNION ALL SELECT 'activity_log', tenant_id FROM activity_log WHERE tenant_id IN (SELECT entity_id FROM sel))
SELECT table_name, entity_id::VARCHAR AS entity_id, count(*)::BIGINT AS n_rows FROM r GROUP BY ALL
