WITH attr AS (
  SELECT run_name, chapter, entity_id, prefix, split_part(a.e, '=', 1) AS k,
         substr(a.e, strpos(a.e, '=') + 1) AS v, a.i
  FROM (SELECT DISTINCT * FROM archive_index) ai,
       LATERAL (SELECT unnest(ai.attributes) AS e, generate_subscripts(ai.attributes, 1) AS i) a
  WHERE strpos(a.e, '=') > 0),
attr_last AS (
  SELECT run_name, chapter, entity_id, prefix, k, arg_max(v, i) AS v FROM attr GROUP BY ALL),
cat AS (
  SELECT DISTINCT entity_id, prefix, (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END) AS created_at, attributes, run_name, chapter FROM archive_index)
SELECT DISTINCT c.entity_id, c.prefix, c.created_at FROM cat c
WHERE c.run_name = 'closed-tenants-2025' AND c.chapter = 'tenants'
  AND c.created_at BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
  AND c.entity_id IN ('1', '10', '007', 'a/b', 'O''B')
  AND EXISTS (SELECT 1 FROM attr_last a WHERE a.run_name = c.run_name AND a.chapter = c.chapter
              AND a.entity_id = c.entity_id AND a.prefix = c.prefix AND a.k = 'plan' AND a.v = 'team')
