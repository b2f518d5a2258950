WITH calls AS MATERIALIZED ({{replayed_calls}})
SELECT e.type_name, e.qualified_name, e.entries, s.relations, e.saved, e.changed, c.called_at AS changed_at
FROM calls e JOIN calls s ON s.call_id = e.saved JOIN calls c ON c.call_id = e.changed
WHERE e.step = e.last_step AND e.entries IS NOT NULL
