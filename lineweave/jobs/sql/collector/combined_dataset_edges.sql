SELECT input_type, input_qn, output_type, output_qn, count(*) AS n_processes, min(ended_at) AS first_seen,
    max(ended_at) AS last_seen, count(*) FILTER (logged) AS n_from_logs
FROM (SELECT *, false AS logged FROM ({{lineage_edges}})
      UNION ALL SELECT *, true FROM ({{eventlog_lineage}})
      WHERE regexp_replace(process_qn, '\.[^.]*$', '') NOT IN (SELECT app_id FROM executions))
GROUP BY ALL
