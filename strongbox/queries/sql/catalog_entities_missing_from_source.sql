SELECT DISTINCT run_name, chapter, entity_id FROM archive_index
WHERE (chapter = 'tenants' AND entity_id NOT IN (SELECT tenant_id::VARCHAR FROM tenants WHERE tenant_id IS NOT NULL))
   OR (chapter = 'projects' AND entity_id NOT IN (SELECT project_id::VARCHAR FROM projects WHERE project_id IS NOT NULL))
