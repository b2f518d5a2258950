WITH writers AS MATERIALIZED (SELECT * FROM ({{logged_writers}}) WHERE status = 'SUCCEEDED' AND NOT is_v2),
logged AS ({{logged_outputs}}),
ins AS (SELECT DISTINCT process_qn, type_name, qualified_name
        FROM ({{eventlog_scans}}) JOIN writers USING (app_id, execution_id)),
outs AS (SELECT DISTINCT process_qn, type_name, qualified_name
         FROM ({{named_log_mentions}}) JOIN writers USING (app_id, execution_id))
SELECT process_qn, i.type_name AS input_type, i.qualified_name AS input_qn, o.type_name AS output_type,
    o.qualified_name AS output_qn, ended_at
FROM ins i JOIN (SELECT * FROM outs ANTI JOIN ins USING (process_qn, qualified_name)) o USING (process_qn)
JOIN (SELECT process_qn, max(ended_at) AS ended_at FROM writers GROUP BY 1) USING (process_qn)
