-- Every distinct execution with its verdict, statement and start.
WITH judged AS (
    SELECT e.*, e.app_id || '.' || coalesce(e.root_execution_id, e.execution_id) AS process_qn,
        e.ended_at - to_microseconds(greatest(coalesce(e.duration_ns, 0), 0) // 1000) AS started_at,
        CASE WHEN s.enabled IS FALSE THEN 'disabled'
             WHEN status <> 'SUCCEEDED' THEN 'failed'
             WHEN is_streaming THEN 'streaming'
             WHEN command IS NULL THEN 'read_only'
             WHEN command = 'CreateViewCommand' AND view_type IS DISTINCT FROM 'PersistedView' THEN 'temp_view'
             WHEN command = 'InsertIntoHiveDirCommand' AND coalesce(out_path, '') = '' THEN 'empty_location'
             WHEN command IN ('CreateTableCommand', 'CreateDataSourceTableCommand') THEN 'entity_only'
             WHEN command IN ('InsertIntoHiveTable', 'InsertIntoHadoopFsRelationCommand',
                 'CreateHiveTableAsSelectCommand', 'CreateDataSourceTableAsSelectCommand',
                 'InsertIntoHiveDirCommand', 'InsertIntoDataSourceDirCommand', 'WriteToDataSourceV2Exec',
                 'LoadDataCommand', 'CreateViewCommand', 'InsertIntoDataSourceCommand',
                 'SaveIntoDataSourceCommand', 'CreateTableLikeCommand') THEN 'process'
             ELSE 'unknown_command' END AS verdict
    FROM (SELECT DISTINCT ON (execution_id) * FROM executions) e
    LEFT JOIN app_settings s ON s.app_id = e.app_id
)
SELECT *, verdict NOT IN ('disabled', 'failed', 'streaming') AS tracked FROM judged
