WITH edges AS MATERIALIZED ({{graph_edges}}), paths AS MATERIALIZED ({{shortest_paths}})
SELECT p.src.kind AS type_name, p.src.qn AS qualified_name, min(p.dst).kind AS loop_type,
    min(p.dst).qn AS loop_qn, count(*) AS loop_size
FROM paths p JOIN paths back ON back.src = p.dst AND back.dst = p.src
GROUP BY p.src HAVING count(*) > 1
