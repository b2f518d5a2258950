WITH edges AS MATERIALIZED ({{graph_edges}})
SELECT src.kind AS source_type, src.qn AS source_qn, dst.kind AS target_type, dst.qn AS target_qn, hops
FROM ({{shortest_paths}}) WHERE hops > 0
