WITH events AS (
    SELECT e.*, t.owner, e.catalog_key || '.' || db_name AS db_qn,
        db_qn || '.' || table_name AS old_qn, db_qn || '.' || new_table_name AS new_qn
    FROM ({{judged_events}}) e
    LEFT JOIN catalog_tables t ON t.catalog_key = e.catalog_key AND t.db = db_name AND t.tbl = table_name
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY table_id) = 1
)
SELECT event_id, 'spark_db' AS type_name, ts, 'save' AS op, db_qn AS qualified_name,
    NULL::VARCHAR AS new_qualified_name, db_name AS name,
    CASE WHEN verdict = 'save_db' THEN app_user ELSE owner END AS owner
FROM events WHERE verdict IN ('save_db', 'save_table')
UNION ALL SELECT event_id, 'spark_storagedesc', ts, 'save', old_qn || '.storageFormat', NULL, NULL, NULL
FROM events WHERE verdict = 'save_table'
UNION ALL SELECT event_id, 'spark_table', ts, 'save', old_qn, NULL, table_name, owner
FROM events WHERE verdict = 'save_table'
UNION ALL SELECT event_id, 'spark_storagedesc', ts, 'update', old_qn || '.storageFormat',
    new_qn || '.storageFormat', NULL, NULL
FROM events WHERE verdict = 'rename'
UNION ALL SELECT event_id, 'spark_table', ts, 'update', old_qn, new_qn, new_table_name, NULL
FROM events WHERE verdict = 'rename'
UNION ALL SELECT event_id, 'spark_db', ts, 'delete', db_qn, NULL, NULL, NULL
FROM events WHERE verdict = 'drop_db'
UNION ALL SELECT event_id, path_type, ts, 'delete', path_qn, NULL, NULL, NULL
FROM events JOIN ({{db_drop_paths}}) USING (event_id) WHERE path_qn IS NOT NULL
