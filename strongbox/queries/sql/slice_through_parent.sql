WITH tk AS (
  SELECT tenant_id AS entity_id, min(closed_at) AS created_at
  FROM tenants
  WHERE status = 'closed' AND tenant_id IS NOT NULL
    AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
  GROUP BY tenant_id),
owned AS (SELECT DISTINCT tenant_id AS owner, project_id FROM projects
          WHERE tenant_id IN (SELECT entity_id FROM tk) AND project_id IS NOT NULL)
SELECT o.owner AS entity_id, a.* FROM activity_log a JOIN owned o ON a.project_id = o.project_id
