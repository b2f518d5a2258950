WITH members AS (
    SELECT execution_id, process_qn, max(ended_at) OVER (PARTITION BY process_qn) AS ended_at
    FROM ({{judged_executions}}) WHERE verdict = 'process'
),
touched AS MATERIALIZED (
    SELECT DISTINCT process_qn, ended_at, is_input, type_name, qualified_name, catalog_key, db_name, table_name
    FROM (SELECT *, true AS is_input FROM ({{read_datasets}})
          UNION ALL BY NAME SELECT *, false AS is_input FROM ({{written_datasets}}))
    JOIN members USING (execution_id) WHERE table_name IS NOT NULL
),
fates AS (
    SELECT * FROM (
        SELECT catalog_key, db_name, table_name, ts, event_id, effect FROM ({{name_events}})
        UNION SELECT catalog_key, db_name, t.table_name, ts, event_id, 'dropped_with_database'
        FROM ({{judged_events}}) JOIN touched t USING (catalog_key, db_name) WHERE verdict = 'drop_db')
    QUALIFY row_number() OVER (PARTITION BY catalog_key, db_name, table_name ORDER BY ts DESC, event_id DESC) = 1
),
judged AS MATERIALIZED (
    SELECT *, coalesce(effect <> 'replaced' AND ts > ended_at, false) AS has_gone
    FROM touched LEFT JOIN fates USING (catalog_key, db_name, table_name)
),
builds AS (
    SELECT * FROM judged WHERE NOT is_input
    QUALIFY row_number() OVER (PARTITION BY catalog_key, db_name, table_name
                               ORDER BY ended_at DESC, process_qn DESC) = 1
)
SELECT b.type_name, b.qualified_name, process_qn, s.qualified_name AS source_qn,
    s.effect AS cause, s.event_id, s.ts AS vacated_at
FROM builds b JOIN judged s USING (process_qn)
WHERE s.is_input AND s.has_gone AND NOT b.has_gone
