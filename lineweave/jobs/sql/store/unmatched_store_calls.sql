WITH calls AS MATERIALIZED ({{replayed_calls}})
SELECT call_id, op, type_name, qualified_name,
    CASE WHEN saved IS NULL THEN 'never_saved' ELSE 'deleted' END AS reason,
    (SELECT arg_min(s.call_id, s.step) FROM calls s
     WHERE s.entity = c.entity AND s.step > c.step AND s.op = 'save') AS next_save_call_id
FROM calls c WHERE op IN ('update', 'delete') AND NOT effective
