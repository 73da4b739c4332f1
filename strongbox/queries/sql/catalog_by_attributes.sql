WITH attr AS (
  SELECT run_name, chapter, entity_id, prefix, split_part(a.e, '=', 1) AS k,
         substr(a.e, strpos(a.e, '=') + 1) AS v, a.i
  FROM (SELECT DISTINCT * FROM archive_index) ai,
       LATERAL (SELECT unnest(ai.attributes) AS e, generate_subscripts(ai.attributes, 1) AS i) a
  WHERE strpos(a.e, '=') > 0),
attr_last AS (
  SELECT run_name, chapter, entity_id, prefix, k, arg_max(v, i) AS v FROM attr GROUP BY ALL)
SELECT DISTINCT a.entity_id, a.prefix FROM attr_last a JOIN attr_last b
  ON a.run_name = b.run_name AND a.chapter = b.chapter AND a.entity_id = b.entity_id AND a.prefix = b.prefix
WHERE a.run_name = 'closed-tenants-2025' AND a.chapter = 'tenants'
  AND a.k = 'plan' AND a.v = 'team' AND b.k = 'reason' AND b.v = 'closed'
