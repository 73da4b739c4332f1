WITH attr AS (
  SELECT run_name, chapter, entity_id, prefix, split_part(a.e, '=', 1) AS k,
         substr(a.e, strpos(a.e, '=') + 1) AS v, a.i
  FROM (SELECT DISTINCT * FROM archive_index) ai,
       LATERAL (SELECT unnest(ai.attributes) AS e, generate_subscripts(ai.attributes, 1) AS i) a
  WHERE strpos(a.e, '=') > 0),
attr_last AS (
  SELECT run_name, chapter, entity_id, prefix, k, arg_max(v, i) AS v FROM attr GROUP BY ALL)
SELECT run_name, chapter, k AS attr_key, v AS attr_value, count(DISTINCT entity_id)::BIGINT AS n_entities
FROM attr_last GROUP BY ALL
