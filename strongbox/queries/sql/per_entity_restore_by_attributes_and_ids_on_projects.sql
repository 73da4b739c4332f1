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
sel AS (SELECT entity_id FROM pk WHERE entity_id IN (SELECT project_id FROM projects WHERE list_contains(labels, 'legacy'))),
now AS (SELECT project_id FROM projects
        WHERE project_id IN (SELECT entity_id FROM sel)
           OR NOT (coalesce(tenant_id IN (SELECT entity_id FROM tk), false) OR coalesce(project_id IN (SELECT entity_id FROM pk), false)))
SELECT p.project_id, p.parent_id,
       CASE WHEN p.parent_id IS NOT NULL THEN p.parent_id IN (SELECT project_id FROM now WHERE project_id IS NOT NULL) END AS parent_present,
       (SELECT count(*) FROM activity_log a WHERE a.project_id = p.project_id)::BIGINT AS n_log_rows
FROM projects p WHERE p.project_id IN (SELECT entity_id FROM sel)
