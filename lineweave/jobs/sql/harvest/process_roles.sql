-- The relations `reads` and `writes` (execution_id, type_name, qualified_name), gathered per process.
WITH members AS (SELECT * FROM ({{judged_executions}}) WHERE verdict = 'process'),
spans AS (SELECT process_qn, min(started_at) AS started_at, max(ended_at) AS ended_at FROM members GROUP BY 1),
ins AS (SELECT DISTINCT process_qn, type_name, qualified_name FROM reads JOIN members USING (execution_id)),
outs AS (SELECT DISTINCT process_qn, type_name, qualified_name FROM writes JOIN members USING (execution_id)),
roles AS (
    SELECT *, 'input' AS role FROM ins
    UNION ALL
    SELECT *, CASE WHEN EXISTS (SELECT 1 FROM ins WHERE ins.process_qn = outs.process_qn
                                AND ins.qualified_name = outs.qualified_name)
                   THEN 'discarded' ELSE 'output' END FROM outs
)
SELECT process_qn, role, type_name, qualified_name, started_at, ended_at FROM roles JOIN spans USING (process_qn)
