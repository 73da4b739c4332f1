WITH archived AS (
  SELECT DISTINCT entity_id FROM archive_index WHERE run_name = 'nightly-2025-10-01' AND chapter = 'tenants')
SELECT a.entity_id, count(*)::BIGINT AS n_late, min(l.occurred_at) AS first_occurred_at,
       max(l.ingested_at) AS last_ingested_at
FROM activity_log l JOIN archived a ON l.tenant_id::VARCHAR = a.entity_id
WHERE l.occurred_at < TIMESTAMP '2025-10-01 00:00:00' AND l.ingested_at >= TIMESTAMP '2025-10-01 00:00:00'
GROUP BY a.entity_id
