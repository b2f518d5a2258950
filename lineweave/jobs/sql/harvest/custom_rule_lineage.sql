WITH ruled AS (
    SELECT e.*, input_rule, output_rule, emits_process
    FROM ({{judged_executions}}) e JOIN custom_rules r ON r.command = e.command
    WHERE verdict = 'unknown_command'
),
table_mentions AS (
    SELECT execution_id, app_id, true AS is_input, coalesce(src_db, session_db) AS db, src_table AS tbl
    FROM ruled WHERE input_rule = 'source_table'
    UNION ALL
    SELECT execution_id, app_id, false, coalesce(out_db, session_db), out_table
    FROM ruled WHERE output_rule = 'table'
),
path_mentions AS (
    SELECT execution_id, app_id, true AS is_input, src_path AS path FROM ruled WHERE input_rule = 'source_path'
    UNION ALL
    SELECT execution_id, app_id, false, out_path FROM ruled WHERE output_rule = 'path'
),
found AS (
    SELECT execution_id, is_input, type_name, qualified_name FROM ({{named_tables}})
    UNION SELECT execution_id, is_input, type_name, qualified_name FROM ({{named_paths}})
    UNION SELECT execution_id, true, type_name, qualified_name
    FROM ({{execution_inputs}}) JOIN ruled USING (execution_id) WHERE input_rule = 'leaves'
)
SELECT execution_id,
    CASE WHEN is_input THEN 'input' WHEN NOT emits_process THEN 'entity'
         WHEN bool_or(is_input) OVER (PARTITION BY execution_id, qualified_name) THEN 'discarded'
         ELSE 'output' END AS role,
    type_name, qualified_name, command
FROM found JOIN ruled USING (execution_id) WHERE emits_process OR NOT is_input
