WITH reads AS (
    SELECT table_id, max(ended_at) AS last_read_at
    FROM ({{table_references}}) JOIN plan_nodes USING (execution_id, node_id)
    JOIN ({{judged_executions}}) USING (execution_id)
    WHERE is_leaf AND tracked GROUP BY 1
),
cutoff AS (SELECT max(ended_at) - INTERVAL 336 HOUR AS moment FROM executions)
SELECT table_id, catalog_key, db, tbl, owner,
    CASE WHEN last_read_at IS NULL THEN 'never_read' ELSE 'idle' END AS state, last_read_at
FROM catalog_tables LEFT JOIN reads USING (table_id)
WHERE (last_read_at > (SELECT moment FROM cutoff)) IS NOT TRUE
    AND (create_time > (SELECT moment FROM cutoff)) IS NOT TRUE
