WITH renames AS (
    SELECT *, list_filter(store_before, lambda x: x.qn = qualified_name)[1].saved AS moved,
        list_filter(store_before, lambda x: x.qn = new_qualified_name)[1].saved AS replaced
    FROM ({{replayed_changes}}) WHERE type_name = 'spark_table' AND op = 'update'
)
SELECT event_id, ts, qualified_name AS old_qn, new_qualified_name AS new_qn,
    CASE WHEN moved IS NULL THEN 'missing_source' ELSE 'overwrites' END AS problem,
    CASE WHEN moved IS NOT NULL THEN replaced END AS replaced_event_id
FROM renames WHERE moved IS NULL OR replaced IS NOT NULL
