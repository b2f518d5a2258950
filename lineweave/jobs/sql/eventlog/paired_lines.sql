-- The first start line and the first end line of each logged execution.
WITH numbered AS (
    SELECT *, CASE WHEN json_type(doc, '$.executionId') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(json_extract_string(doc, '$.executionId') AS BIGINT) END AS execution_id
    FROM ({{sorted_lines}}) WHERE kind IN ('sql_start', 'sql_end')
)
SELECT app_id, execution_id, arg_min(doc, line_id) FILTER (kind = 'sql_start') AS opening,
    arg_min(doc, line_id) FILTER (kind = 'sql_end') AS closing
FROM numbered WHERE execution_id IS NOT NULL GROUP BY app_id, execution_id
