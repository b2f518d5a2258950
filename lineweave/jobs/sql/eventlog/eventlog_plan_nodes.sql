WITH RECURSIVE tree(app_id, execution_id, route, node) AS (
    SELECT app_id, execution_id, []::BIGINT[], json_extract(opening, '$.sparkPlanInfo')
    FROM ({{paired_lines}}) WHERE json_type(opening, '$.sparkPlanInfo') = 'OBJECT'
    UNION ALL
    SELECT app_id, execution_id, list_append(route, place), child
    FROM (SELECT app_id, execution_id, route, unnest(children) AS child, unnest(range(len(children))) AS place
          FROM (SELECT *, json_extract(node, '$.children[*]') AS children FROM tree))
    WHERE json_type(child) = 'OBJECT'
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY app_id, execution_id ORDER BY route) - 1)::INTEGER AS node_no FROM tree
)
SELECT n.app_id, n.execution_id, n.node_no, p.node_no AS parent_no, len(n.route)::INTEGER AS depth,
    json_extract_string(n.node, '$.nodeName') AS node_name,
    json_extract_string(n.node, '$.simpleString') AS simple_string,
    json_extract_string(n.node, '$.metadata.Location') AS location,
    coalesce(json_array_length(n.node, '$.children'), 0) = 0 AS is_leaf
FROM numbered n LEFT JOIN numbered p ON p.app_id = n.app_id AND p.execution_id = n.execution_id
    AND len(p.route) = len(n.route) - 1 AND p.route = array_pop_back(n.route)
