-- The logged executions of collecting applications whose root is a writing command or a V2 write, of any status.
SELECT e.*, e.app_id || '.' || root_execution_id AS process_qn, node_name, simple_string AS text,
    node_name IN ('AppendData', 'OverwriteByExpression', 'OverwritePartitionsDynamic') AS is_v2
FROM ({{eventlog_executions}}) e JOIN ({{eventlog_plan_nodes}}) n USING (app_id, execution_id)
LEFT JOIN app_settings s ON s.app_id = e.app_id
WHERE s.enabled IS NOT FALSE AND node_no = 0
    AND (is_v2 OR starts_with(node_name, 'Execute ') AND node_name[9:] IN (
        'InsertIntoHiveTable', 'InsertIntoHadoopFsRelationCommand',
        'CreateHiveTableAsSelectCommand', 'CreateDataSourceTableAsSelectCommand',
        'InsertIntoHiveDirCommand', 'InsertIntoDataSourceDirCommand', 'WriteToDataSourceV2Exec',
        'LoadDataCommand', 'CreateViewCommand', 'InsertIntoDataSourceCommand',
        'SaveIntoDataSourceCommand', 'CreateTableLikeCommand'))
    AND (node_name <> 'Execute CreateViewCommand' OR contains(simple_string, 'PersistedView'))
