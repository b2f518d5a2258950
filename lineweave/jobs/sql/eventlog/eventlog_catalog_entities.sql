WITH catalog_events AS MATERIALIZED (SELECT line_id AS event_id, * FROM ({{eventlog_catalog_events}}))
SELECT type_name, qualified_name, name, owner, saved_event_id AS saved_line_id,
    changed_event_id AS changed_line_id, changed_at
FROM ({{catalog_entities}})
