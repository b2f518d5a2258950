WITH reads AS (
    SELECT type_name, qualified_name, count(DISTINCT process_qn) AS n, count(DISTINCT exec_user) AS users,
        max(ended_at) AS last_at
    FROM ({{dated_reads}}) GROUP BY ALL
),
writes AS (
    SELECT type_name, qualified_name, count(DISTINCT process_qn) AS n, max(ended_at) AS last_at,
        list(exec_user ORDER BY ended_at, execution_id)[-1] AS last_writer
    FROM ({{execution_outputs}}) JOIN ({{judged_executions}}) USING (execution_id) GROUP BY 1, 2
)
SELECT type_name, qualified_name, coalesce(r.n, 0) AS n_reads, coalesce(w.n, 0) AS n_writes,
    coalesce(users, 0) AS n_readers, r.last_at AS last_read_at, w.last_at AS last_written_at, last_writer
FROM reads r FULL JOIN writes w USING (type_name, qualified_name)
