WITH calls AS MATERIALIZED ({{replayed_calls}}),
ends AS (SELECT * FROM calls WHERE step = last_step),
updates AS (
    SELECT c.entity, c.step, c.call_id, unnest(map_keys(c.attributes)) AS attribute
    FROM calls c JOIN ends e ON e.saved = c.saved WHERE c.op = 'update' AND e.entries IS NOT NULL
)
SELECT call_id, op, type_name, qualified_name FROM calls
WHERE call_id IN (SELECT CASE WHEN entries IS NULL THEN changed ELSE saved END FROM ends)
    OR call_id IN (SELECT arg_max(call_id, step) FROM updates GROUP BY entity, attribute)
