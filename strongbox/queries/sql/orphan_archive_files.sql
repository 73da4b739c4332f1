WITH f AS (SELECT DISTINCT path, size_bytes FROM archive_files WHERE split_part(path, '/', 2) = 'chapters')
SELECT path, split_part(path, '/', 1) AS run, split_part(path, '/', 4) AS entity_folder, size_bytes
FROM f
WHERE NOT EXISTS (
  SELECT 1 FROM archive_index c
  WHERE starts_with(f.path, c.prefix || '/') AND strpos(substr(f.path, length(c.prefix) + 2), '/') = 0)
