WITH ok AS (
  SELECT DISTINCT o_orderkey AS entity_id FROM orders
  WHERE o_orderdate BETWEEN TIMESTAMP '1997-01-01 00:00:00' AND TIMESTAMP '1997-03-31 00:00:00'),
s AS (
  SELECT 'lineitem' AS table_name, 'partial' AS type, count(*)::BIGINT AS n_rows,
         coalesce(sum(((CASE WHEN l.l_orderkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_partkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_suppkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_linenumber IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN l.l_quantity IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_extendedprice IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_discount IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_tax IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(l.l_returnflag), 0)
      + coalesce(strlen(l.l_linestatus), 0)
      + (CASE WHEN l.l_shipdate IS NULL THEN 0 ELSE 8 END))), 0)::BIGINT AS bytes
  FROM lineitem l WHERE l.l_orderkey IN (SELECT entity_id FROM ok)
  UNION ALL
  SELECT 'orders', 'shared', count(*)::BIGINT, coalesce(sum(((CASE WHEN o.o_orderkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN o.o_custkey IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(o.o_orderstatus), 0)
      + (CASE WHEN o.o_totalprice IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN o.o_orderdate IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(o.o_orderpriority), 0))), 0)::BIGINT
  FROM orders o WHERE o.o_orderkey IN (SELECT entity_id FROM ok))
SELECT table_name, type, n_rows, bytes, (CASE WHEN (bytes) IS NULL THEN NULL WHEN (bytes) >= (1::BIGINT << 50) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) > (1::HUGEINT << 50) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 50)) * 2) = (1::HUGEINT << 50) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 50)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' PB' WHEN (bytes) >= (1::BIGINT << 40) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) > (1::HUGEINT << 40) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 40)) * 2) = (1::HUGEINT << 40) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 40)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' TB' WHEN (bytes) >= (1::BIGINT << 30) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) > (1::HUGEINT << 30) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 30)) * 2) = (1::HUGEINT << 30) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 30)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' GB' WHEN (bytes) >= (1::BIGINT << 20) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) > (1::HUGEINT << 20) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 20)) * 2) = (1::HUGEINT << 20) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 20)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' MB' WHEN (bytes) >= (1::BIGINT << 10) THEN (((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) // 100)::VARCHAR || CASE WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100 = 0 THEN '' WHEN ((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 10 = 0 THEN '.' || ((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100) // 10)::VARCHAR ELSE '.' || lpad((((((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) + CASE WHEN (((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) > (1::HUGEINT << 10) OR ((((bytes)::HUGEINT * 100 % (1::HUGEINT << 10)) * 2) = (1::HUGEINT << 10) AND ((bytes)::HUGEINT * 100 // (1::HUGEINT << 10)) % 2 = 1) THEN 1 ELSE 0 END)) % 100)::VARCHAR, 2, '0') END || ' KB' ELSE (bytes)::VARCHAR || ' B' END) AS size FROM s
