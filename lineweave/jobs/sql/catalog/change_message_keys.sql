-- The messages of publish_changes without their payload.
SELECT event_id, type_name, type_name || '|' || qualified_name AS message_key,
    row_number() OVER (PARTITION BY type_name, qualified_name ORDER BY ts, event_id) AS key_seq, op
FROM ({{catalog_changes}})
