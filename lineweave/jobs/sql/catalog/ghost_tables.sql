WITH events AS ({{judged_events}})
SELECT t.qualified_name, d.event_id AS drop_event_id, d.ts AS dropped_at, d.verdict AS cause
FROM ({{catalog_entities}}) t JOIN events s ON s.event_id = t.saved_event_id
JOIN events d ON d.catalog_key = s.catalog_key AND d.db_name = s.db_name
WHERE t.type_name = 'spark_table' AND (d.ts, d.event_id) > (t.changed_at, t.changed_event_id)
    AND (d.verdict = 'drop_db' OR (d.verdict = 'drop_table' AND d.table_name = t.name))
QUALIFY row_number() OVER (PARTITION BY t.qualified_name ORDER BY d.ts, d.event_id) = 1
