WITH RECURSIVE edges AS MATERIALIZED ({{lineage_edges}}),
tainted AS (
    SELECT request_id, type_name, qualified_name, since AS tainted_at, NULL::VARCHAR AS process_qn
    FROM trace_requests WHERE direction = 'downstream' AND since IS NOT NULL
    UNION
    SELECT request_id, output_type, output_qn, ended_at, e.process_qn
    FROM tainted t JOIN edges e ON input_type = type_name AND input_qn = qualified_name AND ended_at > tainted_at
)
SELECT * FROM tainted
QUALIFY row_number() OVER (PARTITION BY request_id, type_name, qualified_name ORDER BY tainted_at, process_qn) = 1
