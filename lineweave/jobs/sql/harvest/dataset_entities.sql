WITH members AS (SELECT * FROM ({{judged_executions}}) WHERE verdict = 'process'),
mentions AS MATERIALIZED (
    SELECT d.*, ended_at
    FROM (SELECT * FROM ({{read_datasets}}) UNION ALL BY NAME SELECT * FROM ({{written_datasets}})) d
    JOIN members USING (execution_id)
),
relations AS (
    SELECT execution_id, ended_at, app_id, leaf_kind = 'JDBCRelation' AS is_jdbc, n.options
    FROM plan_nodes n JOIN members USING (execution_id)
    WHERE is_leaf AND leaf_kind IN ('JDBCRelation', 'HBaseRelation')
        AND command NOT IN ('LoadDataCommand', 'CreateTableLikeCommand')
    UNION ALL SELECT execution_id, ended_at, app_id, provider = 'jdbc', options FROM members
    WHERE command = 'SaveIntoDataSourceCommand' AND provider = 'jdbc'
        OR command = 'InsertIntoDataSourceCommand' AND provider IN ('jdbc', 'hbase')
),
jdbc_mentions AS (
    SELECT execution_id, ended_at, options['url'] AS url, options['dbtable'] AS dbtable FROM relations WHERE is_jdbc
),
hbase_mentions AS (
    SELECT execution_id, ended_at, app_id, options['catalog'] AS catalog FROM relations WHERE NOT is_jdbc
),
paths AS (
    SELECT DISTINCT qualified_name AS path_id, '' AS app_id, qualified_name AS path
    FROM mentions WHERE type_name IN ('hdfs_path', 'fs_path')
),
spark_tables AS MATERIALIZED (
    SELECT m.*, table_id, owner FROM mentions m
    LEFT JOIN catalog_tables t ON t.catalog_key = m.catalog_key AND t.db = db_name AND t.tbl = table_name
    WHERE type_name = 'spark_table'
    QUALIFY row_number() OVER (PARTITION BY qualified_name
                               ORDER BY ended_at DESC, execution_id DESC, table_name, table_id) = 1
),
owned AS (
    SELECT catalog_key || '.' || db_name AS db_qn, catalog_key, db_name, owner FROM spark_tables
    WHERE table_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY db_qn ORDER BY ended_at DESC, execution_id DESC, table_name) = 1
),
entities AS (
    SELECT DISTINCT type_name, qualified_name FROM mentions WHERE type_name = 'hive_table'
    UNION ALL BY NAME SELECT * EXCLUDE (path_id), name AS path FROM ({{path_entities}})
    UNION ALL BY NAME (SELECT DISTINCT ON (qualified_name) type_name, qualified_name, coalesce(dbtable, '') AS name
        FROM ({{named_jdbc_tables}}) ORDER BY ended_at DESC, execution_id DESC, coalesce(dbtable, ''))
    UNION ALL BY NAME (SELECT DISTINCT ON (qualified_name) type_name, qualified_name, name,
            namespace || ':' || name AS uri
        FROM ({{named_hbase_tables}}) ORDER BY ended_at DESC, execution_id DESC, name, uri)
    UNION ALL BY NAME SELECT 'spark_storagedesc' AS type_name, qualified_name, location, provider, storage_properties
        FROM ({{directory_export_descriptors}})
    UNION ALL BY NAME SELECT type_name, qualified_name, table_name AS name FROM spark_tables WHERE table_id IS NULL
    UNION ALL BY NAME SELECT 'spark_table' AS type_name, * EXCLUDE (table_id, db_known, create_time),
            floor(epoch_us(create_time) / 1000)::BIGINT AS create_time
        FROM ({{table_entities}}) SEMI JOIN spark_tables USING (table_id)
    UNION ALL BY NAME SELECT * EXCLUDE (table_id) FROM ({{storage_entities}}) SEMI JOIN spark_tables USING (table_id)
    UNION ALL BY NAME (SELECT DISTINCT ON (db_qn) 'spark_db' AS type_name, db_qn AS qualified_name, db_name AS name,
            o.owner, 'USER' AS owner_type, e.description, e.location, e.parameters
        FROM owned o LEFT JOIN catalog_databases d ON d.catalog_key = o.catalog_key AND d.name = db_name
        LEFT JOIN ({{db_entities}}) e ON e.db_id = d.db_id ORDER BY d.db_id)
)
SELECT type_name, entity AS qualified_name, attribute, value
FROM (UNPIVOT (SELECT qualified_name AS entity, COLUMNS(*)::VARCHAR FROM entities)
      ON COLUMNS(* EXCLUDE (type_name, entity)) INTO NAME attribute VALUE value)
