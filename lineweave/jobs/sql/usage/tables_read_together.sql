WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY type_name, qualified_name) AS n
    FROM (SELECT DISTINCT process_qn, type_name, qualified_name FROM ({{dated_reads}})
          WHERE type_name NOT IN ('hdfs_path', 'fs_path'))
)
SELECT a.type_name AS type_a, a.qualified_name AS qn_a, b.type_name AS type_b, b.qualified_name AS qn_b,
    count(*) AS n_both, a.n AS n_a, b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM reads a JOIN reads b USING (process_qn)
WHERE (a.qualified_name, a.type_name) < (b.qualified_name, b.type_name)
GROUP BY 1, 2, 3, 4, a.n, b.n HAVING count(*) >= 2
