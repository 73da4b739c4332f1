WITH all_sizes AS (
  SELECT 'tenants' AS table_name, coalesce(sum(((CASE WHEN tenant_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(slug), 0)
      + coalesce(strlen(display_name), 0)
      + coalesce(strlen(plan), 0)
      + coalesce(strlen(status), 0)
      + coalesce(strlen(region), 0)
      + (CASE WHEN created_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN closed_at IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(settings), 0))), 0)::BIGINT AS bytes FROM tenants
  UNION ALL SELECT 'projects', coalesce(sum(((CASE WHEN project_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN tenant_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN parent_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(name), 0)
      + (CASE WHEN created_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN archived IS NULL THEN 0 ELSE 1 END)
      + (CASE WHEN budget IS NULL THEN 0 ELSE 16 END)
      + coalesce(list_sum(list_transform(labels, lambda x: coalesce(strlen(x), 0))), 0))), 0) FROM projects
  UNION ALL SELECT 'invoices', coalesce(sum(((CASE WHEN invoice_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN tenant_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(number), 0)
      + (CASE WHEN issued_on IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN due_on IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN amount IS NULL THEN 0 ELSE 16 END)
      + coalesce(strlen(currency), 0)
      + coalesce(strlen(status), 0)
      + (CASE WHEN billing IS NULL THEN 0 ELSE coalesce(strlen(billing.name), 0) + coalesce(strlen(billing.country), 0) + coalesce(strlen(billing.tax_id), 0) END)
      + coalesce(list_sum(list_transform(tags, lambda x: coalesce(strlen(x), 0))), 0))), 0) FROM invoices
  UNION ALL SELECT 'table_registry', coalesce(sum(((CASE WHEN tenant_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(table_name), 0)
      + coalesce(strlen(schema_name), 0)
      + (CASE WHEN registered_at IS NULL THEN 0 ELSE 8 END))), 0) FROM table_registry
  UNION ALL SELECT 'activity_log', coalesce(sum(((CASE WHEN log_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN tenant_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN project_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(actor), 0)
      + coalesce(strlen(action), 0)
      + (CASE WHEN occurred_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN ingested_at IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(payload), 0))), 0) FROM activity_log
  UNION ALL SELECT 'archive_index', coalesce(sum((coalesce(strlen(entity_id), 0)
      + coalesce(strlen(prefix), 0)
      + coalesce(strlen(created_at), 0)
      + coalesce(strlen(chapter), 0)
      + coalesce(list_sum(list_transform(attributes, lambda x: coalesce(strlen(x), 0))), 0)
      + coalesce(strlen(run_name), 0))), 0) FROM archive_index
  UNION ALL SELECT 'archive_files', coalesce(sum((coalesce(strlen(path), 0)
      + (CASE WHEN size_bytes IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN modified_at IS NULL THEN 0 ELSE 8 END))), 0) FROM archive_files
  UNION ALL SELECT 'dump_lines', coalesce(sum((coalesce(strlen(dump_name), 0)
      + (CASE WHEN line_no IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(line), 0))), 0) FROM dump_lines
  UNION ALL SELECT 'plan_steps', coalesce(sum((coalesce(strlen(book), 0)
      + coalesce(strlen(chapter), 0)
      + coalesce(strlen(namespace), 0)
      + coalesce(strlen(step), 0)
      + coalesce(strlen(step_type), 0)
      + (CASE WHEN position IS NULL THEN 0 ELSE 4 END)
      + coalesce(strlen(source_table), 0)
      + coalesce(strlen(key_column), 0))), 0) FROM plan_steps),
listed AS (
  SELECT DISTINCT namespace, schema_name, table_name FROM table_directory
  WHERE namespace NOT IN (SELECT namespace FROM table_directory WHERE is_template)),
ns AS (
  SELECT l.namespace, count(*)::BIGINT AS n_tables, coalesce(sum(s.bytes), 0)::BIGINT AS bytes
  FROM listed l LEFT JOIN all_sizes s USING (table_name) GROUP BY l.namespace)
SELECT namespace, n_tables, bytes, (CASE WHEN (bytes) IS NULL THEN NULL WHEN (bytes) >= (1::BIGINT << 50) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' PB' WHEN (bytes) >= (1::BIGINT << 40) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' TB' WHEN (bytes) >= (1::BIGINT << 30) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' GB' WHEN (bytes) >= (1::BIGINT << 20) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' MB' WHEN (bytes) >= (1::BIGINT << 10) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' KB' ELSE (bytes)::VARCHAR || ' B' END) AS size FROM ns
