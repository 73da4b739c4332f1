WITH expected(chapter, file_name) AS (VALUES
  ('tenants', 'invoices.dump'), ('tenants', 'projects.dump'), ('tenants', 'activity_log.dump'),
  ('projects', 'projects.dump'), ('projects', 'activity_log.dump')),
f AS (SELECT path, max(modified_at) AS modified_at, max(size_bytes) AS size_bytes FROM archive_files GROUP BY path),
e AS (SELECT DISTINCT run_name, chapter, entity_id, prefix FROM archive_index),
complete AS (
  SELECT e.run_name, e.chapter, e.entity_id, e.prefix, max(f.modified_at) AS archived_at, sum(f.size_bytes)::BIGINT AS stored_bytes
  FROM e JOIN (SELECT *, count(*) OVER (PARTITION BY chapter) AS n FROM expected) x USING (chapter) JOIN f ON f.path = e.prefix || '/' || x.file_name
  GROUP BY ALL
  HAVING count(*) = max(x.n)),
best AS (
  SELECT *, count(DISTINCT run_name) OVER (PARTITION BY chapter, entity_id) AS n_complete FROM complete
  QUALIFY row_number() OVER (PARTITION BY chapter, entity_id ORDER BY archived_at DESC, run_name DESC, prefix DESC) = 1)
SELECT a.chapter, a.entity_id, a.n_runs, coalesce(b.n_complete, 0) AS n_complete, b.run_name, b.prefix, b.archived_at, b.stored_bytes
FROM (SELECT chapter, entity_id, count(DISTINCT run_name) AS n_runs FROM e GROUP BY ALL) a
LEFT JOIN best b USING (chapter, entity_id)
