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
counts AS (
  SELECT 'invoices' AS table_name, count(*)::BIGINT AS n_rows_before,
         count(*) FILTER (WHERE tenant_id IN (SELECT entity_id FROM tk))::BIGINT AS n_rows_removed FROM invoices
  UNION ALL
  SELECT 'projects', count(*), count(*) FILTER (WHERE tenant_id IN (SELECT entity_id FROM tk)
                                               OR project_id IN (SELECT entity_id FROM pk)) FROM projects
  UNION ALL
  SELECT 'activity_log', count(*), count(*) FILTER (WHERE tenant_id IN (SELECT entity_id FROM tk)
                                                   OR project_id IN (SELECT entity_id FROM pk)) FROM activity_log)
SELECT table_name, n_rows_before, n_rows_removed, n_rows_before - n_rows_removed AS n_rows_after FROM counts
