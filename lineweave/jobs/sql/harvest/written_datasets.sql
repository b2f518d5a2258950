-- What each execution of a process writes; tables also carry their place in the catalog.
WITH runs AS (
    SELECT *,
        CASE WHEN command IN ('SaveIntoDataSourceCommand', 'InsertIntoDataSourceCommand')
                  AND provider = 'jdbc' THEN 'jdbc'
             WHEN command = 'SaveIntoDataSourceCommand' THEN 'nothing'
             WHEN command = 'InsertIntoDataSourceCommand' AND provider = 'hbase' THEN 'hbase'
             WHEN command IN ('InsertIntoDataSourceCommand', 'InsertIntoHadoopFsRelationCommand')
                  AND out_in_catalog IS NOT TRUE THEN 'path'
             WHEN command IN ('InsertIntoHiveDirCommand', 'InsertIntoDataSourceDirCommand',
                  'WriteToDataSourceV2Exec') THEN 'path'
             ELSE 'table' END AS target
    FROM ({{judged_executions}}) WHERE verdict = 'process'
),
table_mentions AS (
    SELECT execution_id, app_id, coalesce(out_db, session_db) AS db, out_table AS tbl FROM runs
    WHERE target = 'table'
),
path_mentions AS (
    SELECT execution_id, app_id, out_path AS path FROM runs WHERE target = 'path'
    UNION ALL
    SELECT execution_id, app_id, unnest(map_values(partition_locations)) FROM runs
    WHERE command = 'WriteToDataSourceV2Exec'
),
jdbc_mentions AS (
    SELECT execution_id, options['url'] AS url, options['dbtable'] AS dbtable FROM runs WHERE target = 'jdbc'
),
hbase_mentions AS (SELECT execution_id, app_id, options['catalog'] AS catalog FROM runs WHERE target = 'hbase')
SELECT d.* REPLACE (CASE WHEN command = 'InsertIntoDataSourceDirCommand' THEN 'spark_storagedesc'
                         ELSE type_name END AS type_name), command
FROM ({{mentioned_datasets}}) d JOIN runs r ON r.execution_id = d.execution_id
