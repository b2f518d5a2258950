WITH table_mentions AS (
    SELECT DISTINCT n.execution_id, n.node_id, e.app_id, coalesce(n.db, e.session_db) AS db, n.tbl
    FROM plan_nodes n JOIN executions e ON e.execution_id = n.execution_id
)
SELECT execution_id, node_id, db_name, table_name, type_name, qualified_name, min(t.table_id) AS table_id
FROM ({{named_tables}}) n
LEFT JOIN catalog_tables t ON t.catalog_key = n.catalog_key AND t.db = n.db_name AND t.tbl = n.table_name
GROUP BY ALL
