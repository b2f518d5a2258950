WITH nodes AS (SELECT DISTINCT execution_id, node_id, parent_id, is_leaf FROM plan_nodes)
SELECT DISTINCT execution_id, 'no_plan' AS defect, 0::BIGINT AS n_nodes
FROM executions ANTI JOIN nodes USING (execution_id)
UNION ALL
SELECT execution_id, 'no_execution', count(*) FROM nodes ANTI JOIN executions USING (execution_id) GROUP BY 1
UNION ALL
SELECT execution_id, 'root_count', count(*) - count(parent_id) FROM nodes
GROUP BY 1 HAVING count(*) - count(parent_id) <> 1
UNION ALL
SELECT n.execution_id, 'lost_parent', count(*)
FROM nodes n ANTI JOIN nodes p ON p.execution_id = n.execution_id AND p.node_id = n.parent_id
WHERE n.parent_id IS NOT NULL GROUP BY 1
UNION ALL
SELECT n.execution_id, 'lost_child', count(*)
FROM nodes n ANTI JOIN nodes c ON c.execution_id = n.execution_id AND c.parent_id = n.node_id
WHERE NOT n.is_leaf GROUP BY 1
