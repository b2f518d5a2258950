SELECT app_id, execution_id, root_execution_id, started_at, ended_at, duration_ms, status
FROM ({{eventlog_executions}}) JOIN ({{paired_lines}}) USING (app_id, execution_id)
WHERE opening IS NOT NULL AND closing IS NOT NULL
