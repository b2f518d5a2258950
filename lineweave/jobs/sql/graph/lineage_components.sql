WITH RECURSIVE edges AS MATERIALIZED ({{graph_edges}}),
nodes AS MATERIALIZED (
    SELECT node, row_number() OVER (ORDER BY node) AS id
    FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
),
links AS MATERIALIZED (
    SELECT unnest([a.id, b.id]) AS src, unnest([b.id, a.id]) AS dst
    FROM edges JOIN nodes a ON a.node = src JOIN nodes b ON b.node = dst
),
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT k.dst, min(l.label) FROM labels l JOIN links k ON k.src = l.id
    JOIN recurring.labels known ON known.id = k.dst GROUP BY k.dst HAVING min(l.label) < min(known.label)
)
SELECT n.node.kind AS type_name, n.node.qn AS qualified_name, smallest.node.kind AS component_type,
    smallest.node.qn AS component_qn, count(*) OVER (PARTITION BY label) AS component_size
FROM labels l JOIN nodes n ON n.id = l.id JOIN nodes smallest ON smallest.id = l.label
