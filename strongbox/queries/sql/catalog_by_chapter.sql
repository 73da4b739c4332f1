WITH cat AS (
  SELECT DISTINCT entity_id, prefix, (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END) AS created_at, attributes, run_name, chapter FROM archive_index)
SELECT DISTINCT entity_id, prefix, created_at FROM cat WHERE run_name = 'closed-tenants-2025' AND chapter = 'tenants'
