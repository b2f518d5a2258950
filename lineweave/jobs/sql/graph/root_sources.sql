WITH edges AS MATERIALIZED ({{graph_edges}})
SELECT p.dst.kind AS type_name, p.dst.qn AS qualified_name, p.src.kind AS root_type, count(*) AS n_roots,
    min(hops) AS nearest_hops, max(hops) AS farthest_hops, arg_min(p.src.qn, (hops, p.src.qn)) AS nearest_root_qn
FROM ({{shortest_paths}}) p ANTI JOIN edges e ON e.dst = p.src
WHERE hops > 0 GROUP BY 1, 2, 3
