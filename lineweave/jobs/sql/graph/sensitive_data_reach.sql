WITH edges AS MATERIALIZED ({{graph_edges}}),
marked AS (
    SELECT DISTINCT struct_pack(qn := qualified_name, kind := type_name) AS src
    FROM ({{snapshot_qualified_names}}) JOIN catalog_tables USING (table_id) WHERE properties['sensitive'] = 'true'
)
SELECT dst.kind AS type_name, dst.qn AS qualified_name, min(hops) AS hops, count(*) AS n_marked_sources,
    dst.kind NOT IN ('hive_table', 'spark_table') AS outside_catalog
FROM ({{shortest_paths}}) JOIN marked USING (src) GROUP BY dst
