WITH jobs AS (
    SELECT process_qn, list(app_name ORDER BY execution_id)[1] AS job
    FROM ({{judged_executions}}) WHERE verdict = 'process' GROUP BY 1
)
SELECT w.job AS producer_job, r.job AS consumer_job, count(*) AS n_handovers,
    count(DISTINCT (type_name, qualified_name)) AS n_datasets, min(age_seconds) AS min_age_seconds,
    max(age_seconds) AS max_age_seconds
FROM ({{run_provenance}}) p JOIN jobs r ON r.process_qn = p.process_qn JOIN jobs w ON w.process_qn = p.writer_qn
WHERE w.job <> r.job GROUP BY 1, 2
