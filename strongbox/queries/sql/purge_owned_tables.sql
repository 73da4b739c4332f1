WITH tk AS (
  SELECT tenant_id AS entity_id, min(closed_at) AS created_at
  FROM tenants
  WHERE status = 'closed' AND tenant_id IS NOT NULL
    AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
  GROUP BY tenant_id),
owned AS (SELECT r.table_name, count(DISTINCT r.tenant_id)::BIGINT AS n_owners FROM legacy_registry r
          WHERE r.table_name IS NOT NULL AND r.tenant_id IN (SELECT entity_id FROM tk) GROUP BY r.table_name),
sizes AS (
  SELECT 'legacy_uploads' AS table_name, count(*)::BIGINT AS n_rows, coalesce(sum((CASE WHEN t.upload_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.path), 0)
      + (CASE WHEN t.size_bytes IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.uploaded_at IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.public IS NULL THEN 0 ELSE 1 END)
      + coalesce(strlen(t.meta.mime), 0) + (CASE WHEN t.meta.width IS NULL THEN 0 ELSE 4 END) + (CASE WHEN t.meta.height IS NULL THEN 0 ELSE 4 END)), 0)::BIGINT AS bytes FROM legacy_uploads t
  UNION ALL
  SELECT 'legacy_answers' AS table_name, count(*)::BIGINT AS n_rows, coalesce(sum((CASE WHEN t.answer_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.form), 0)
      + coalesce(list_sum(list_transform(t.answers, lambda x: coalesce(strlen(x), 0))), 0)
      + (CASE WHEN t.score IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN t.submitted_on IS NULL THEN 0 ELSE 4 END)), 0)::BIGINT AS bytes FROM legacy_answers t
  UNION ALL
  SELECT 'legacy_webhooks' AS table_name, count(*)::BIGINT AS n_rows, coalesce(sum((CASE WHEN t.call_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.url), 0)
      + (CASE WHEN t.http_status IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN t.sent_at IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.body), 0)), 0)::BIGINT AS bytes FROM legacy_webhooks t
  UNION ALL
  SELECT 'legacy_prices' AS table_name, count(*)::BIGINT AS n_rows, coalesce(sum((CASE WHEN t.price_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(t.sku), 0)
      + (CASE WHEN t.price IS NULL THEN 0 ELSE 16 END)
      + (CASE WHEN t.valid_from IS NULL THEN 0 ELSE 4 END)), 0)::BIGINT AS bytes FROM legacy_prices t)
SELECT coalesce(s.table_name, o.table_name) AS table_name, coalesce(o.n_owners, 0) AS n_owners,
       CASE WHEN s.table_name IS NULL THEN 'missing' WHEN o.table_name IS NULL THEN 'kept' ELSE 'dropped' END AS status,
       CASE WHEN o.table_name IS NOT NULL THEN s.n_rows END AS n_rows,
       CASE WHEN o.table_name IS NOT NULL THEN s.bytes END AS bytes
FROM sizes s FULL JOIN owned o ON s.table_name = o.table_name
