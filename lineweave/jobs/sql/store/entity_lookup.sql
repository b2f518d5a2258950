WITH stored AS MATERIALIZED (SELECT *, {{entries_text}} AS text FROM ({{stored_entities}})),
held AS (SELECT type_name, qualified_name, unnest(relations) AS r FROM stored),
gets AS (SELECT DISTINCT call_id, type_name, coalesce(qualified_name, '') AS qn FROM store_calls WHERE op = 'get')
SELECT call_id,
    CASE WHEN s.text IS NOT NULL THEN 'direct' WHEN h.type_name IS NOT NULL THEN 'relation' ELSE 'missing' END AS found,
    s.text AS attributes, CASE WHEN s.text IS NULL THEN h.type_name END AS holder_type,
    CASE WHEN s.text IS NULL THEN h.qualified_name END AS holder_qn
FROM gets g LEFT JOIN stored s ON s.type_name = g.type_name AND s.qualified_name = g.qn
LEFT JOIN held h ON h.r.type_name = g.type_name AND h.r.qualified_name = g.qn
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY h.qualified_name, h.type_name) = 1
