-- What each tracked execution reads; tables also carry their place in the catalog.
WITH runs AS (SELECT * FROM ({{judged_executions}}) WHERE tracked),
leaves AS (
    SELECT n.*, r.app_id, r.session_db, leaf_kind IN ('FileRelation', 'FileSourceScanExec') AS of_files
    FROM plan_nodes n JOIN runs r ON r.execution_id = n.execution_id
    WHERE n.is_leaf AND coalesce(r.command, '') NOT IN ('LoadDataCommand', 'CreateTableLikeCommand')
),
table_mentions AS (
    SELECT execution_id, app_id, coalesce(db, session_db) AS db, tbl FROM leaves
    WHERE of_files OR leaf_kind IN ('HiveTableRelation', 'HiveTableScanExec', 'View')
    UNION ALL
    SELECT execution_id, app_id, coalesce(src_db, session_db), src_table FROM runs
    WHERE command = 'CreateTableLikeCommand'
),
path_mentions AS (
    SELECT execution_id, app_id, unnest(input_files) AS path FROM leaves WHERE of_files AND tbl IS NULL
    UNION ALL
    SELECT execution_id, app_id, src_path FROM runs WHERE command = 'LoadDataCommand'
),
jdbc_mentions AS (
    SELECT execution_id, options['url'] AS url, options['dbtable'] AS dbtable FROM leaves
    WHERE leaf_kind = 'JDBCRelation'
),
hbase_mentions AS (
    SELECT execution_id, app_id, options['catalog'] AS catalog FROM leaves WHERE leaf_kind = 'HBaseRelation'
)
{{mentioned_datasets}}
