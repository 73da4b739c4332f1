WITH typed AS (
  SELECT run_name, chapter, entity_id, prefix, attributes,
         (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
               THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END) AS created_at
  FROM archive_index),
chosen AS (
  SELECT run_name, chapter, entity_id,
         arg_min({'p': prefix, 'c': created_at, 'a': attributes},
                 (created_at IS NULL, created_at, prefix, -coalesce(len(attributes), -1))) AS w
  FROM typed GROUP BY run_name, chapter, entity_id),
picked AS (
  SELECT run_name, chapter, entity_id, w.p AS prefix, w.c AS created_at, w.a AS attributes FROM chosen),
entries AS (
  SELECT p.run_name, p.chapter, p.entity_id, split_part(a.e, '=', 1) AS k, substr(a.e, strpos(a.e, '=') + 1) AS v, a.i
  FROM picked p, LATERAL (SELECT unnest(p.attributes) AS e, generate_subscripts(p.attributes, 1) AS i) a
  WHERE strpos(a.e, '=') > 0),
last AS (
  SELECT run_name, chapter, entity_id, k, arg_max(v, i) AS v FROM entries GROUP BY ALL),
maps AS (
  SELECT run_name, chapter, entity_id, map_from_entries(list({'key': k, 'value': v})) AS attributes
  FROM last GROUP BY ALL)
SELECT p.run_name, p.chapter, p.entity_id, p.prefix, p.created_at, coalesce(m.attributes, MAP {}::MAP(VARCHAR, VARCHAR)) AS attributes
FROM picked p LEFT JOIN maps m USING (run_name, chapter, entity_id)
