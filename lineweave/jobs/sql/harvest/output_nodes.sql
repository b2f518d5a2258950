SELECT DISTINCT * FROM (
    SELECT n.execution_id, n.node_id, n.node_kind, n.is_leaf,
        n.node_kind IN ('DataWritingCommandExec', 'WriteToDataSourceV2Exec') AS is_writer,
        coalesce(p.node_kind = 'UnionExec', false) AS under_union
    FROM plan_nodes n LEFT JOIN plan_nodes p ON p.execution_id = n.execution_id AND p.node_id = n.parent_id
) WHERE is_leaf OR is_writer OR under_union
