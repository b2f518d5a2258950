WITH edges AS MATERIALIZED ({{graph_edges}})
SELECT src.kind AS type_name, src.qn AS qualified_name, count(*) FILTER (hops = 1) AS n_direct,
    count(*) - 1 AS n_downstream
FROM ({{shortest_paths}}) GROUP BY src
