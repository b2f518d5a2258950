WITH inputs AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM ({{graph_edges}}) QUALIFY n >= 3)
SELECT a.dst.kind AS type_a, a.dst.qn AS qn_a, b.dst.kind AS type_b, b.dst.qn AS qn_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM inputs a JOIN inputs b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.n, b.n HAVING jaccard >= 0.75
