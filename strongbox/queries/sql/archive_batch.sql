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
steps(chapter, step, type, table_name) AS (VALUES
  ('tenants', 'invoices', 'partial', 'invoices'),
  ('tenants', 'projects', 'partial', 'projects'),
  ('tenants', 'activity_log', 'hook/partial', 'activity_log'),
  ('projects', 'projects', 'partial', 'projects'),
  ('projects', 'activity_log', 'hook/partial', 'activity_log')),
per_entity AS (
  SELECT 'tenants' AS chapter, 'invoices' AS step, k.entity_id, count(*) AS n_rows, sum(((CASE WHEN t.invoice_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.tenant_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.number), 0)
      + (CASE WHEN t.issued_on IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN t.due_on IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN t.amount IS NULL THEN 0 ELSE 16 END)
      + coalesce(strlen(t.currency), 0)
      + coalesce(strlen(t.status), 0)
      + (CASE WHEN t.billing IS NULL THEN 0 ELSE coalesce(strlen(t.billing.name), 0) + coalesce(strlen(t.billing.country), 0) + coalesce(strlen(t.billing.tax_id), 0) END)
      + coalesce(list_sum(list_transform(t.tags, lambda x: coalesce(strlen(x), 0))), 0))) AS bytes
  FROM invoices t JOIN tk k ON t.tenant_id = k.entity_id GROUP BY k.entity_id
  UNION ALL
  SELECT 'tenants', 'projects', k.entity_id, count(*), sum(((CASE WHEN t.project_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.tenant_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.parent_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.name), 0)
      + (CASE WHEN t.created_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.archived IS NULL THEN 0 ELSE 1 END)
      + (CASE WHEN t.budget IS NULL THEN 0 ELSE 16 END)
      + coalesce(list_sum(list_transform(t.labels, lambda x: coalesce(strlen(x), 0))), 0)))
  FROM projects t JOIN tk k ON t.tenant_id = k.entity_id GROUP BY k.entity_id
  UNION ALL
  SELECT 'tenants', 'activity_log', k.entity_id, count(*), sum(((CASE WHEN t.log_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.tenant_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.project_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.actor), 0)
      + coalesce(strlen(t.action), 0)
      + (CASE WHEN t.occurred_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.ingested_at IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.payload), 0)))
  FROM activity_log t JOIN tk k ON t.tenant_id = k.entity_id GROUP BY k.entity_id
  UNION ALL
  SELECT 'projects', 'projects', k.entity_id, count(*), sum(((CASE WHEN t.project_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.tenant_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.parent_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.name), 0)
      + (CASE WHEN t.created_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.archived IS NULL THEN 0 ELSE 1 END)
      + (CASE WHEN t.budget IS NULL THEN 0 ELSE 16 END)
      + coalesce(list_sum(list_transform(t.labels, lambda x: coalesce(strlen(x), 0))), 0)))
  FROM projects t JOIN pk k ON t.project_id = k.entity_id GROUP BY k.entity_id
  UNION ALL
  SELECT 'projects', 'activity_log', k.entity_id, count(*), sum(((CASE WHEN t.log_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.tenant_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.project_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.actor), 0)
      + coalesce(strlen(t.action), 0)
      + (CASE WHEN t.occurred_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.ingested_at IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.payload), 0)))
  FROM activity_log t JOIN pk k ON t.project_id = k.entity_id GROUP BY k.entity_id),
step_totals AS (
  SELECT s.chapter, s.step, s.type, s.table_name,
         coalesce(sum(p.n_rows), 0)::BIGINT AS n_rows, coalesce(sum(p.bytes), 0)::BIGINT AS bytes
  FROM steps s LEFT JOIN per_entity p ON p.chapter = s.chapter AND p.step = s.step
  GROUP BY ALL),
owned AS (
  SELECT DISTINCT 'tenants' AS chapter, 'table' AS type, r.table_name
  FROM table_registry r JOIN tk k ON r.tenant_id = k.entity_id WHERE r.table_name IS NOT NULL),
report AS (
  SELECT chapter, type, table_name, n_rows, bytes FROM step_totals
  UNION ALL
  SELECT chapter, type, table_name, NULL::BIGINT, NULL::BIGINT FROM owned)
SELECT s.chapter, s.step, s.table_name, s.n_rows, s.bytes FROM step_totals s
WHERE (s.chapter = 'tenants' AND EXISTS (SELECT 1 FROM tk)) OR (s.chapter = 'projects' AND EXISTS (SELECT 1 FROM pk))
