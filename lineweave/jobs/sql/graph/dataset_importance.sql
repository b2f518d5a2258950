WITH RECURSIVE edges AS MATERIALIZED ({{graph_edges}}),
nodes AS MATERIALIZED (
    SELECT node, sum(fed)::BIGINT AS n_inputs, sum(1 - fed)::BIGINT AS n_consumers, count(*) OVER () AS n
    FROM (SELECT src AS node, 0 AS fed FROM edges UNION ALL SELECT dst, 1 FROM edges) GROUP BY node
),
ranks(step, node, n_inputs, n, score) AS (
    SELECT 0, node, n_inputs, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node, n_inputs, n, 0.15 / n + 0.85 * (coalesce(received, 0)
        + coalesce(sum(score) FILTER (n_inputs = 0) OVER (), 0) / n)
    FROM ranks LEFT JOIN (SELECT src AS node, sum(score / n_inputs) AS received
                          FROM ranks JOIN edges ON dst = node GROUP BY src) USING (node)
    WHERE step < 20
)
SELECT node.kind AS type_name, node.qn AS qualified_name, score, n_consumers
FROM ranks JOIN nodes USING (node) WHERE step = 20
