WITH stored AS MATERIALIZED ({{stored_entities}}),
held AS (
    SELECT DISTINCT type_name, qualified_name, r.rel AS rel, r.type_name AS target_type, r.qualified_name AS target_qn
    FROM (SELECT type_name, qualified_name, unnest(relations) AS r FROM stored)
)
SELECT h.*, CASE WHEN EXISTS (SELECT 1 FROM store_calls c WHERE op = 'save' AND c.type_name = target_type
                              AND coalesce(c.qualified_name, '') = target_qn)
                 THEN 'deleted' ELSE 'never_saved' END AS reason
FROM held h ANTI JOIN stored s ON s.type_name = target_type AND s.qualified_name = target_qn
WHERE rel IS NOT NULL AND target_type IS NOT NULL AND target_qn IS NOT NULL
