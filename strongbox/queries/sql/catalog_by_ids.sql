SELECT DISTINCT entity_id, prefix FROM archive_index
WHERE run_name = 'closed-tenants-2025' AND chapter = 'tenants'
  AND entity_id IN ('1', '007', 'a/b', 'O''B', '7', 'zz-unknown')
