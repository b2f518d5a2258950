WITH edges AS MATERIALIZED ({{graph_edges}}),
paths AS MATERIALIZED ({{shortest_paths}}),
steps AS (SELECT 'downstream' AS direction, src, dst FROM edges UNION ALL SELECT 'upstream', dst, src FROM edges),
routes AS (SELECT 'downstream' AS direction, * FROM paths UNION ALL SELECT 'upstream', dst, src, hops FROM paths),
hits AS (
    SELECT request_id, r.direction, dst AS node, hops
    FROM trace_requests r JOIN routes p ON p.direction = r.direction AND p.src.kind = r.type_name
        AND p.src.qn = r.qualified_name
    WHERE max_depth IS NULL OR hops <= max_depth
)
SELECT h.request_id, h.node.kind AS type_name, h.node.qn AS qualified_name, h.hops,
    min(v.node).kind AS via_type, min(v.node).qn AS via_qn
FROM hits h JOIN steps s ON s.direction = h.direction AND s.dst = h.node
JOIN hits v ON v.request_id = h.request_id AND v.node = s.src AND v.hops = h.hops - 1
GROUP BY h.request_id, h.node, h.hops
UNION ALL SELECT request_id, type_name, qualified_name, 0, NULL, NULL FROM trace_requests
