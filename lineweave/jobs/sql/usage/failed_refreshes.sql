WITH outcomes AS (SELECT execution_id, process_qn, ended_at, status FROM ({{judged_executions}})),
as_if_successful AS (SELECT * REPLACE ('SUCCEEDED' AS status) FROM executions WHERE command <> 'CreateViewCommand'),
targets AS (WITH executions AS (SELECT * FROM as_if_successful) SELECT * FROM ({{execution_outputs}})),
attempts AS (
    SELECT *, max(ended_at) FILTER (status = 'SUCCEEDED')
        OVER (PARTITION BY type_name, qualified_name) AS last_success_at
    FROM targets JOIN outcomes USING (execution_id)
)
SELECT type_name, qualified_name, last_success_at, count(DISTINCT process_qn) AS n_failures,
    min(ended_at) AS failing_since, arg_max(process_qn, (ended_at, process_qn)) AS last_failed_qn
FROM attempts WHERE last_success_at IS NULL OR ended_at > last_success_at GROUP BY 1, 2, 3
