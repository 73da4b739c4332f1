WITH expected(chapter, file_name) AS (VALUES
  ('tenants', 'invoices.dump'), ('tenants', 'projects.dump'), ('tenants', 'activity_log.dump'),
  ('projects', 'projects.dump'), ('projects', 'activity_log.dump')),
e AS (SELECT DISTINCT run_name, chapter, entity_id, prefix FROM archive_index)
SELECT e.run_name, e.chapter, e.entity_id, x.file_name
FROM e JOIN expected x USING (chapter)
WHERE e.prefix || '/' || x.file_name NOT IN (SELECT path FROM archive_files)
