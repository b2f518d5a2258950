WITH touched AS (
    SELECT *, unnest(list_distinct(list_concat(map_keys(entries_before), map_keys(entries)))) AS attribute
    FROM ({{replayed_calls}}) WHERE effective
)
SELECT call_id, attribute, type_name, qualified_name, op, caller, called_at,
    entries_before[attribute] AS old_value, entries[attribute] AS new_value
FROM touched WHERE old_value IS DISTINCT FROM new_value
