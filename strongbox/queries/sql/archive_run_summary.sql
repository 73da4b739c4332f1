WITH c AS (
  SELECT run_name, count(DISTINCT chapter)::BIGINT AS n_chapters,
         count(DISTINCT (chapter, entity_id))::BIGINT AS n_entities,
         min((CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END)) AS first_entity_time, max((CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END)) AS last_entity_time
  FROM archive_index GROUP BY run_name),
f AS (
  SELECT split_part(path, '/', 1) AS run_name, count(*)::BIGINT AS n_files, sum(size_bytes)::BIGINT AS bytes
  FROM (SELECT DISTINCT path, size_bytes FROM archive_files) GROUP BY 1),
j AS (
  SELECT coalesce(c.run_name, f.run_name) AS run_name, coalesce(n_chapters, 0)::BIGINT AS n_chapters,
         coalesce(n_entities, 0)::BIGINT AS n_entities, first_entity_time, last_entity_time,
         coalesce(n_files, 0)::BIGINT AS n_files, coalesce(bytes, 0)::BIGINT AS bytes
  FROM c FULL JOIN f ON c.run_name = f.run_name)
SELECT *, (CASE WHEN (bytes) IS NULL THEN NULL WHEN (bytes) >= (1::BIGINT << 50) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' PB' WHEN (bytes) >= (1::BIGINT << 40) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' TB' WHEN (bytes) >= (1::BIGINT << 30) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' GB' WHEN (bytes) >= (1::BIGINT << 20) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' MB' WHEN (bytes) >= (1::BIGINT << 10) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' KB' ELSE (bytes)::VARCHAR || ' B' END) AS size FROM j
