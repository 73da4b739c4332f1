WITH tk AS (
  SELECT tenant_id AS entity_id, min(closed_at) AS created_at
  FROM tenants
  WHERE status = 'closed' AND tenant_id IS NOT NULL
    AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
  GROUP BY tenant_id),
sel AS (SELECT entity_id FROM tk WHERE created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999999'),
legacy AS (
  SELECT 'legacy_uploads' AS table_name, count(*) AS n_rows FROM legacy_uploads
  UNION ALL SELECT 'legacy_answers' AS table_name, count(*) AS n_rows FROM legacy_answers
  UNION ALL SELECT 'legacy_webhooks' AS table_name, count(*) AS n_rows FROM legacy_webhooks
  UNION ALL SELECT 'legacy_prices' AS table_name, count(*) AS n_rows FROM legacy_prices),
r AS (
  SELECT tenant_id, 'hook/partial' AS kind, 'activity_log' AS table_name FROM activity_log
  UNION ALL SELECT tenant_id, 'partial', 'invoices' FROM invoices
  UNION ALL SELECT tenant_id, 'partial', 'projects' FROM projects)
SELECT tenant_id::VARCHAR AS entity_id, kind, table_name, count(*)::BIGINT AS n_rows
FROM r WHERE tenant_id IN (SELECT entity_id FROM sel) GROUP BY ALL
UNION ALL
SELECT DISTINCT g.tenant_id::VARCHAR, 'table', l.table_name, l.n_rows::BIGINT
FROM legacy_registry g JOIN legacy l ON g.table_name = l.table_name WHERE g.tenant_id IN (SELECT entity_id FROM sel)
