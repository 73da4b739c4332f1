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
  GROUP BY project_id)
SELECT entity_id::VARCHAR AS id, 'retention-2026-07-01/chapters/tenants/' || entity_id AS prefix, created_at,
       'tenants' AS chapter, MAP {'reason': 'closed', 'plan': 'enterprise'} AS attributes FROM tk
UNION ALL
SELECT entity_id::VARCHAR, 'retention-2026-07-01/chapters/projects/' || entity_id, created_at,
       'projects', MAP {'reason': 'closed', 'plan': 'enterprise'} FROM pk
