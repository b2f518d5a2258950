WITH hbase_mentions AS (
    SELECT e.execution_id, e.app_id, e.ended_at, n.options['catalog'] AS catalog
    FROM plan_nodes n JOIN executions e ON e.execution_id = n.execution_id
    WHERE n.is_leaf AND n.leaf_kind = 'HBaseRelation'
)
SELECT qualified_name, type_name, min(name) AS name, min(namespace || ':' || name) AS uri,
    count(DISTINCT execution_id) AS n_executions, max(ended_at) AS last_read_at
FROM ({{named_hbase_tables}}) GROUP BY qualified_name, type_name
