SELECT input_type, input_qn, output_type, output_qn, count(*) AS n_processes,
    min(ended_at) AS first_seen, max(ended_at) AS last_seen
FROM ({{lineage_edges}}) GROUP BY ALL
