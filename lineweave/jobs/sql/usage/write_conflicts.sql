WITH writes AS (
    SELECT * FROM ({{process_datasets}})
    JOIN (SELECT DISTINCT process_qn, app_id FROM ({{judged_executions}})) USING (process_qn)
    WHERE role <> 'input'
)
SELECT type_name, qualified_name, a.process_qn AS process_a, b.process_qn AS process_b,
    greatest(a.started_at, b.started_at) AS overlap_from, least(a.ended_at, b.ended_at) AS overlap_to
FROM writes a JOIN writes b USING (type_name, qualified_name)
WHERE a.process_qn < b.process_qn AND a.app_id <> b.app_id AND overlap_from < overlap_to
