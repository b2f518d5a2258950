WITH runs AS ({{judged_executions}}),
members AS (SELECT * FROM runs WHERE verdict = 'process'),
leaves AS (
    SELECT DISTINCT execution_id, node_id, leaf_kind, app_id, n.options['catalog'] AS catalog
    FROM plan_nodes n JOIN members USING (execution_id) WHERE is_leaf
),
hbase_mentions AS (SELECT * FROM leaves WHERE leaf_kind = 'HBaseRelation')
SELECT execution_id, verdict AS reason, command AS detail, 1::BIGINT AS n
FROM runs WHERE verdict IN ('unknown_command', 'empty_location')
UNION ALL
SELECT execution_id, 'missing_output', command, 1 FROM members ANTI JOIN ({{execution_outputs}}) USING (execution_id)
UNION ALL
SELECT execution_id, 'missing_source', command, 1 FROM members ANTI JOIN ({{execution_inputs}}) USING (execution_id)
WHERE command IN ('LoadDataCommand', 'CreateTableLikeCommand')
UNION ALL
SELECT execution_id, 'unknown_leaf', leaf_kind, count(*) FROM leaves
WHERE leaf_kind NOT IN ('HiveTableRelation', 'HiveTableScanExec', 'View', 'FileRelation',
                        'FileSourceScanExec', 'JDBCRelation', 'HBaseRelation')
GROUP BY execution_id, leaf_kind
UNION ALL
SELECT execution_id, 'bad_hbase_catalog', leaf_kind, count(*)
FROM hbase_mentions ANTI JOIN ({{named_hbase_tables}}) USING (execution_id, node_id)
GROUP BY execution_id, leaf_kind
