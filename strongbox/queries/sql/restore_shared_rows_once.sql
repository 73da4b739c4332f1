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
a AS (
  SELECT project_id, 'tenants' AS chapter FROM projects WHERE tenant_id IN (SELECT entity_id FROM tk)
  UNION ALL
  SELECT project_id, 'projects' FROM projects WHERE project_id IN (SELECT entity_id FROM pk))
SELECT project_id, 1::BIGINT AS copies, count(DISTINCT chapter)::INTEGER AS chapters FROM a GROUP BY project_id
