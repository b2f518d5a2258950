WITH nodes AS MATERIALIZED (
    SELECT *, regexp_matches(node_name, '^Scan [^ ]+ spark_catalog\.[^.]*\.') AS of_table,
        regexp_matches(node_name, '(?s)^Scan JDBCRelation\(.*\) \[') AS of_jdbc,
        string_split(node_name[strpos(node_name, ' spark_catalog.'):], '.') AS name_parts,
        regexp_extract_all(simple_string, '`spark_catalog`\.`[^`]*`\.`[^`]*`')[2] AS second_table
    FROM ({{eventlog_plan_nodes}})
),
logged AS (
    SELECT app_id, execution_id, 'table' AS kind, name_parts[2] AS db, array_to_string(name_parts[3:], '.') AS item
    FROM nodes WHERE of_table
    UNION ALL SELECT app_id, execution_id, 'jdbc', NULL, regexp_extract(node_name, '(?s)\((.*)\) \[', 1)
    FROM nodes WHERE of_jdbc AND NOT of_table
    UNION ALL SELECT app_id, execution_id, 'path', NULL,
        unnest(string_split(regexp_extract(location, '(?s)\[(.*)\]', 1), ', '))
    FROM nodes WHERE starts_with(node_name, 'Scan ') AND NOT of_table AND NOT of_jdbc
    UNION ALL SELECT app_id, execution_id, 'path', NULL, string_split(simple_string, ', ')[2]
    FROM nodes WHERE node_name = 'Execute LoadDataCommand'
    UNION ALL SELECT app_id, execution_id, 'table',
        string_split(second_table, '`')[4], string_split(second_table, '`')[6]
    FROM nodes WHERE node_name = 'Execute CreateTableLikeCommand'
)
SELECT * FROM ({{named_log_mentions}})
