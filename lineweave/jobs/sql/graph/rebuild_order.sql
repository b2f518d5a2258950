WITH RECURSIVE edges AS MATERIALIZED ({{graph_edges}}),
paths AS MATERIALIZED ({{shortest_paths}}),
units AS MATERIALIZED (
    SELECT p.src AS node, min(p.dst) AS unit, count(*) > 1 AS in_loop
    FROM paths p JOIN paths back ON back.src = p.dst AND back.dst = p.src GROUP BY p.src
),
feeds AS MATERIALIZED (
    SELECT DISTINCT a.unit AS src, b.unit AS dst
    FROM edges e JOIN units a ON a.node = e.src JOIN units b ON b.node = e.dst WHERE a.unit <> b.unit
),
chains(unit, wave) AS (
    SELECT unit, 0 FROM units UNION SELECT dst, wave + 1 FROM chains JOIN feeds ON src = unit
)
SELECT node.kind AS type_name, node.qn AS qualified_name, max(wave) AS wave, in_loop
FROM units JOIN chains USING (unit) GROUP BY node, in_loop
