WITH edges AS (
    SELECT strftime(date_trunc('week', make_timestamp(epoch_us(ended_at))), '%Y-%m-%d') AS monday,
        input_type AS from_type, output_type AS to_type, process_qn,
        (input_type, input_qn) AS source, (output_type, output_qn) AS target
    FROM ({{lineage_edges}})
)
SELECT coalesce(monday, 'ALL') AS week, coalesce(from_type, 'ALL') AS input_type,
    coalesce(to_type, 'ALL') AS output_type, count(*) AS n_edges, count(DISTINCT process_qn) AS n_processes,
    count(DISTINCT source) AS n_inputs, count(DISTINCT target) AS n_outputs
FROM edges GROUP BY CUBE (monday, from_type, to_type) HAVING count(*) > 0
