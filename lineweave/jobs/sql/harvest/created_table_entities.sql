WITH table_mentions AS (
    SELECT execution_id, app_id, coalesce(out_db, session_db) AS db, out_table AS tbl,
        command, provider, out_path, exec_user
    FROM ({{judged_executions}})
    WHERE tracked AND command IN ('CreateTableCommand', 'CreateDataSourceTableCommand',
                                  'CreateHiveTableAsSelectCommand', 'CreateDataSourceTableAsSelectCommand')
),
found AS (
    SELECT n.*, t AS crawled, CASE WHEN type_name = 'hive_table' THEN 'reference'
        WHEN t.table_id IS NULL THEN 'statement' ELSE 'catalog' END AS origin
    FROM ({{named_tables}}) n
    LEFT JOIN catalog_tables t ON t.catalog_key = n.catalog_key AND t.db = n.db_name AND t.tbl = n.table_name
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY t.table_id) = 1
)
SELECT execution_id, type_name, qualified_name, command NOT LIKE '%AsSelect%' AS entity_only, origin,
    CASE WHEN origin <> 'reference' THEN coalesce(crawled.table_type, 'MANAGED') END AS table_type,
    CASE origin WHEN 'catalog' THEN coalesce(crawled.provider, '')
                WHEN 'statement' THEN coalesce(provider, '') END AS provider,
    CASE WHEN origin = 'catalog' THEN crawled.owner
         WHEN origin = 'statement' AND command = 'CreateHiveTableAsSelectCommand' THEN exec_user END AS owner,
    CASE origin WHEN 'catalog' THEN crawled.storage.location WHEN 'statement' THEN out_path END AS location
FROM found
