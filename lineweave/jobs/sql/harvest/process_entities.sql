WITH leads AS (
    SELECT *, max(ended_at) OVER (PARTITION BY process_qn) AS process_end
    FROM ({{judged_executions}}) WHERE verdict = 'process'
    QUALIFY row_number() OVER (PARTITION BY process_qn ORDER BY execution_id) = 1
),
lists AS (
    SELECT process_qn,
        string_agg(qualified_name, chr(10) ORDER BY qualified_name) FILTER (role = 'input') AS inputs,
        string_agg(qualified_name, chr(10) ORDER BY qualified_name) FILTER (role = 'output') AS outputs,
        bool_or(role = 'discarded') AS had_cycle
    FROM (SELECT DISTINCT process_qn, role, qualified_name FROM ({{process_datasets}})) GROUP BY process_qn
)
SELECT process_qn,
    CASE WHEN app_name = 'Spark shell' THEN 'Spark Job + ' || app_id
         WHEN app_name IS NULL THEN app_id ELSE app_name || ' ' || app_id END AS name,
    execution_id, exec_user AS curr_user, exec_user AS remote_user, process_end AS ended_at,
    coalesce(inputs, '') AS inputs, coalesce(outputs, '') AS outputs, coalesce(had_cycle, false) AS had_cycle,
    details, spark_plan AS spark_plan_description, query_text
FROM leads LEFT JOIN lists USING (process_qn)
