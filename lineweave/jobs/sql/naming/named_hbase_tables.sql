-- The rows of `hbase_mentions` (app_id, catalog, ...) whose JSON names a table, with that name.
WITH parsed AS (
    SELECT *, lower(json_extract_string(complete, '$.table.name')) AS name,
        lower(coalesce(json_extract_string(complete, '$.table.namespace'), 'default')) AS namespace
    FROM (SELECT *, CASE WHEN json_valid(catalog) THEN catalog END AS complete FROM hbase_mentions)
)
SELECT p.*, 'hbase_table' AS type_name,
    namespace || ':' || substr(name, strpos(name, ':') + 1)
        || coalesce('@' || nullif(s.cluster_name, ''), '') AS qualified_name
FROM parsed p LEFT JOIN app_settings s ON s.app_id = p.app_id
WHERE name IS NOT NULL
