WITH views AS (
    SELECT type_name, qualified_name, e.execution_id, ended_at
    FROM ({{execution_outputs}}) o JOIN ({{judged_executions}}) e ON e.execution_id = o.execution_id
    WHERE o.command = 'CreateViewCommand'
    QUALIFY row_number() OVER (PARTITION BY type_name, qualified_name
                               ORDER BY ended_at DESC, e.execution_id DESC) = 1
)
SELECT v.type_name AS view_type, v.qualified_name AS view_qn, i.type_name AS source_type,
    i.qualified_name AS source_qn,
    EXISTS (SELECT 1 FROM views w WHERE w.type_name = i.type_name
            AND w.qualified_name = i.qualified_name) AS source_is_view,
    v.execution_id, v.ended_at AS defined_at
FROM views v JOIN ({{execution_inputs}}) i ON i.execution_id = v.execution_id
WHERE v.type_name <> i.type_name OR v.qualified_name <> i.qualified_name
