WITH tk AS (
  SELECT tenant_id AS entity_id, min(closed_at) AS created_at
  FROM tenants
  WHERE status = 'closed' AND tenant_id IS NOT NULL
    AND closed_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
  GROUP BY tenant_id)
SELECT count(*)::BIGINT AS n_rows, coalesce(sum(((CASE WHEN i.invoice_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN i.tenant_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(i.number), 0)
      + (CASE WHEN i.issued_on IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN i.due_on IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN i.amount IS NULL THEN 0 ELSE 16 END)
      + coalesce(strlen(i.currency), 0)
      + coalesce(strlen(i.status), 0)
      + (CASE WHEN i.billing IS NULL THEN 0 ELSE coalesce(strlen(i.billing.name), 0) + coalesce(strlen(i.billing.country), 0) + coalesce(strlen(i.billing.tax_id), 0) END)
      + coalesce(list_sum(list_transform(i.tags, lambda x: coalesce(strlen(x), 0))), 0))), 0)::BIGINT AS bytes
FROM invoices i WHERE i.tenant_id IN (SELECT entity_id FROM tk)
