SELECT log_id, ingested_at, count(*)::BIGINT AS copies
FROM activity_log
GROUP BY log_id, tenant_id, project_id, actor, action, occurred_at, ingested_at, payload
HAVING count(*) > 1
