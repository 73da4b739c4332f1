WITH sel AS (SELECT DISTINCT entity_id, prefix FROM archive_index WHERE run_name = 'closed-tenants-2025' AND chapter = 'tenants'),
steps(step, kind, target, position) AS (VALUES
  ('invoices', 'partial', 'invoices', 1), ('projects', 'partial', 'projects', 2), ('activity_log', 'hook', 'activity_log', 1)),
files AS (SELECT DISTINCT path FROM archive_files),
m AS (
  SELECT s.entity_id, substr(f.path, length(s.prefix) + 2) AS file_name, st.step,
         CASE WHEN st.step IS NULL THEN 'table' ELSE 'step' END AS kind, st.kind AS step_kind, st.position,
         coalesce(st.target, split_part(substr(f.path, length(s.prefix) + 2), '.', 1)) AS target
  FROM sel s JOIN files f ON starts_with(f.path, s.prefix || '/') AND strpos(substr(f.path, length(s.prefix) + 2), '/') = 0
  LEFT JOIN steps st ON st.step || '.dump' = substr(f.path, length(s.prefix) + 2)),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY
           CASE step_kind WHEN 'hook' THEN 0 WHEN 'partial' THEN 1 ELSE 2 END,
           CASE step_kind WHEN 'hook' THEN -position WHEN 'partial' THEN position ELSE 0 END,
           file_name COLLATE "binary")::INTEGER AS seq
  FROM m)
SELECT entity_id, step, file_name, target, seq, 'load' AS status FROM seq
UNION ALL
SELECT s.entity_id, st.step, NULL, st.target, NULL, 'missing'
FROM (SELECT DISTINCT entity_id FROM sel) s, steps st
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.entity_id = s.entity_id AND m.step = st.step)
