SELECT call_id, type_name, qualified_name,
    count(*) FILTER (op <> 'delete') OVER in_order AS version, called_at AS valid_from,
    lead(called_at) OVER in_order AS valid_to, lead(op) OVER in_order AS ended_by, {{entries_text}} AS attributes
FROM ({{replayed_calls}}) WHERE effective
WINDOW in_order AS (PARTITION BY entity ORDER BY step) QUALIFY op <> 'delete'
