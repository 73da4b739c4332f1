SELECT 'INSERT INTO projects (project_id, tenant_id, parent_id, name, archived) VALUES (' ||
  CASE WHEN project_id IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(project_id::VARCHAR, '\', '\\'), '''', ''''''), chr(10), '\n'), chr(13), '\r') || '''' END || ', ' || CASE WHEN tenant_id IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(tenant_id::VARCHAR, '\', '\\'), '''', ''''''), chr(10), '\n'), chr(13), '\r') || '''' END || ', ' || CASE WHEN parent_id IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(parent_id::VARCHAR, '\', '\\'), '''', ''''''), chr(10), '\n'), chr(13), '\r') || '''' END || ', ' || CASE WHEN name IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(name::VARCHAR, '\', '\\'), '''', ''''''), chr(10), '\n'), chr(13), '\r') || '''' END || ', ' ||
  CASE WHEN archived IS NULL THEN 'NULL' ELSE '''' || replace(replace(replace(replace(archived::VARCHAR, '\', '\\'), '''', ''''''), chr(10), '\n'), chr(13), '\r') || '''' END || ');' AS statement
FROM projects
