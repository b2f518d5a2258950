WITH apps AS (SELECT app_id, arg_min(doc, line_id) AS doc FROM ({{sorted_lines}}) WHERE kind = 'app_start' GROUP BY 1),
timed AS (
    SELECT *, try_cast(json_extract_string(opening, '$.time') AS BIGINT) AS start_ms,
        try_cast(json_extract_string(closing, '$.time') AS BIGINT) AS end_ms
    FROM ({{paired_lines}})
)
SELECT app_id, execution_id,
    coalesce(try_cast(json_extract_string(opening, '$.rootExecutionId') AS BIGINT), execution_id) AS root_execution_id,
    json_extract_string(doc, '$."App Name"') AS app_name, json_extract_string(doc, '$.User') AS exec_user,
    json_extract_string(opening, '$.description') AS description,
    make_timestamptz(start_ms * 1000) AS started_at, make_timestamptz(end_ms * 1000) AS ended_at,
    end_ms - start_ms AS duration_ms,
    CASE WHEN closing IS NULL THEN 'UNFINISHED'
         WHEN json_extract_string(closing, '$.errorMessage') <> '' THEN 'FAILED' ELSE 'SUCCEEDED' END AS status
FROM timed LEFT JOIN apps USING (app_id)
