WITH RECURSIVE edges AS MATERIALIZED ({{graph_edges}}),
consumed AS (
    SELECT struct_pack(qn := qualified_name, kind := type_name) AS node FROM ({{dated_reads}})
    WHERE verdict = 'read_only'
    UNION SELECT dst FROM edges WHERE dst.kind NOT IN ('hive_table', 'spark_table')
),
useful AS (SELECT node FROM consumed UNION SELECT src FROM edges JOIN useful ON dst = node)
SELECT type_name, qualified_name, count(*) AS n_writes, max(ended_at) AS last_written_at
FROM ({{process_datasets}}) ANTI JOIN useful ON node.kind = type_name AND node.qn = qualified_name
WHERE role <> 'input' AND type_name IN ('hive_table', 'spark_table') GROUP BY 1, 2
