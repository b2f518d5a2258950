-- The events that decide what becomes of the table bearing a name.
WITH events AS ({{judged_events}})
SELECT event_id, ts, verdict, catalog_key, db_name, table_name, new_table_name,
    CASE verdict WHEN 'rename' THEN 'moved' WHEN 'drop_table' THEN 'dropped' ELSE 'replaced' END AS effect
FROM events WHERE verdict IN ('rename', 'drop_table') OR (verdict = 'save_table' AND event = 'CreateTableEvent')
UNION ALL
SELECT event_id, ts, verdict, catalog_key, db_name, new_table_name, NULL, 'replaced'
FROM events WHERE verdict = 'rename'
