WITH ck AS (SELECT DISTINCT c_custkey AS entity_id FROM customer WHERE c_mktsegment = 'BUILDING' AND c_custkey IS NOT NULL),
o AS (SELECT * FROM orders WHERE o_custkey IN (SELECT entity_id FROM ck)),
s AS (
  SELECT 'orders' AS table_name, count(*)::BIGINT AS n_rows, coalesce(sum(((CASE WHEN o.o_orderkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN o.o_custkey IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(o.o_orderstatus), 0)
      + (CASE WHEN o.o_totalprice IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN o.o_orderdate IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(o.o_orderpriority), 0))), 0)::BIGINT AS bytes FROM o
  UNION ALL
  SELECT 'lineitem', count(*), coalesce(sum(((CASE WHEN l.l_orderkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_partkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_suppkey IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_linenumber IS NULL THEN 0 ELSE 4 END)
      + (CASE WHEN l.l_quantity IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_extendedprice IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_discount IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN l.l_tax IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(l.l_returnflag), 0)
      + coalesce(strlen(l.l_linestatus), 0)
      + (CASE WHEN l.l_shipdate IS NULL THEN 0 ELSE 8 END))), 0) FROM lineitem l WHERE l.l_orderkey IN (SELECT o_orderkey FROM o)
  UNION ALL
  SELECT 'events', count(*), coalesce(sum(((CASE WHEN e.event_id IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN e.ts IS NULL THEN 0 ELSE 8 END)
      + (CASE WHEN e.user_id IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(e.event_type), 0)
      + (CASE WHEN e.value IS NULL THEN 0 ELSE 8 END)
      + coalesce(strlen(e.props), 0))), 0) FROM events e WHERE e.user_id IN (SELECT entity_id FROM ck))
SELECT table_name, (SELECT count(*) FROM ck)::BIGINT AS n_entities, n_rows::BIGINT AS n_rows, bytes::BIGINT AS bytes FROM s
