SELECT run_name, chapter, entity_id,
  run_name || '/chapters/' || chapter || '/' ||
  replace(replace(replace(url_encode(entity_id), '~', '%7E'), '%20', '+'), '%2A', '*') AS address
FROM (SELECT DISTINCT run_name, chapter, entity_id FROM archive_index)
