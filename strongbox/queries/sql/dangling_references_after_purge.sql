WITH tk AS (
  SELECT tenant_id AS id FROM tenants
  WHERE status = 'closed' AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'),
pk AS (
  SELECT project_id AS id FROM projects
  WHERE archived AND created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999999'),
marked AS (
  SELECT project_id, parent_id,
         EXISTS (SELECT 1 FROM pk WHERE id = project_id) AS by_project, EXISTS (SELECT 1 FROM tk WHERE id = tenant_id) AS by_tenant
  FROM projects),
purged AS (
  SELECT project_id, bool_or(by_project) AS p, bool_or(by_tenant) AS t
  FROM marked WHERE by_project OR by_tenant GROUP BY project_id),
logged AS (
  SELECT project_id FROM activity_log l
  WHERE NOT EXISTS (SELECT 1 FROM tk WHERE id = l.tenant_id) AND NOT EXISTS (SELECT 1 FROM pk WHERE id = l.project_id)),
children AS (SELECT parent_id AS project_id, count(*) AS n FROM marked WHERE NOT by_project AND NOT by_tenant GROUP BY ALL),
logs AS (SELECT project_id, count(*) AS n FROM logged GROUP BY ALL)
SELECT project_id, coalesce(c.n, 0) AS n_child_projects, coalesce(l.n, 0) AS n_log_rows,
       CASE WHEN p AND t THEN ['projects', 'tenants'] WHEN p THEN ['projects'] ELSE ['tenants'] END AS chapters
FROM purged LEFT JOIN children c USING (project_id) LEFT JOIN logs l USING (project_id)
WHERE c.n > 0 OR l.n > 0
