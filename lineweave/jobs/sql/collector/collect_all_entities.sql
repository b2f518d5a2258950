WITH sightings AS (
    SELECT 'spark_process' AS type_name, process_qn AS qualified_name, ended_at FROM ({{process_entities}})
    UNION ALL SELECT type_name, qualified_name, ended_at FROM ({{process_datasets}})
    UNION ALL SELECT type_name, qualified_name, ended_at
    FROM ({{created_table_entities}}) JOIN executions USING (execution_id)
),
deletes AS (SELECT * FROM ({{catalog_changes}}) WHERE op = 'delete'),
sources AS (
    SELECT s.*, false AS cataloged FROM sightings s ANTI JOIN deletes d
        ON d.type_name = s.type_name AND d.qualified_name = s.qualified_name AND d.ts >= s.ended_at
    UNION ALL SELECT type_name, qualified_name, changed_at, true FROM ({{catalog_entities}})
)
SELECT type_name, qualified_name, bool_or(cataloged) AS from_catalog, bool_or(NOT cataloged) AS from_executions,
    max(ended_at) AS last_seen_at
FROM sources GROUP BY ALL
