WITH ck AS (SELECT DISTINCT c_custkey AS id FROM customer WHERE c_mktsegment = 'BUILDING' AND c_custkey IS NOT NULL),
back AS (SELECT DISTINCT c_custkey AS id FROM customer WHERE c_custkey IN (SELECT id FROM ck) AND c_acctbal < 0 AND NOT isnan(c_acctbal)),
owner AS (SELECT o_orderkey, min(o_custkey) AS id FROM orders WHERE o_orderkey IS NOT NULL AND o_custkey IN (SELECT id FROM ck) GROUP BY o_orderkey),
r AS (
  SELECT 'customer' AS table_name, c.c_custkey AS id, (CASE WHEN c.c_custkey IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(c.c_name), 0)
      + (CASE WHEN c.c_nationkey IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN c.c_acctbal IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(c.c_mktsegment), 0) AS bytes FROM customer c
  UNION ALL
  SELECT 'orders', o.o_custkey, (CASE WHEN o.o_orderkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN o.o_custkey IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(o.o_orderstatus), 0)
      + (CASE WHEN o.o_totalprice IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN o.o_orderdate IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(o.o_orderpriority), 0) FROM orders o
  UNION ALL
  SELECT 'lineitem', w.id, (CASE WHEN l.l_orderkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_partkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_suppkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_linenumber IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN l.l_quantity IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_extendedprice IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_discount IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_tax IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(l.l_returnflag), 0)
      + coalesce(strlen(l.l_linestatus), 0)
      + (CASE WHEN l.l_shipdate IS NULL THEN 0 ELSE 8 END) FROM lineitem l LEFT JOIN owner w ON l.l_orderkey = w.o_orderkey),
s AS (
  SELECT table_name, count(*) AS n_source, count(*) FILTER (WHERE id IN (SELECT id FROM ck)) AS n_archived,
         coalesce(sum(bytes) FILTER (WHERE id IN (SELECT id FROM ck)), 0) AS bytes,
         count(*) FILTER (WHERE id IN (SELECT id FROM back)) AS n_restored
  FROM r GROUP BY table_name)
SELECT table_name, n_source::BIGINT, n_archived::BIGINT, bytes::BIGINT, n_restored::BIGINT, (n_source - n_archived + n_restored)::BIGINT AS n_after FROM s
