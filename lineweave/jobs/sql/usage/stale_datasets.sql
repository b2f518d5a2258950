WITH datasets AS ({{process_datasets}}),
last_writes AS (
    SELECT * FROM datasets WHERE role <> 'input'
    QUALIFY row_number() OVER (PARTITION BY type_name, qualified_name ORDER BY ended_at DESC, process_qn DESC) = 1
)
SELECT b.type_name, b.qualified_name, b.process_qn AS built_by, b.ended_at AS built_at,
    count(*) AS n_newer_inputs, max(w.ended_at) AS newest_input_at,
    (epoch_us(max(w.ended_at)) - epoch_us(b.ended_at)) // 1000000 AS behind_seconds
FROM last_writes b JOIN datasets i ON i.process_qn = b.process_qn AND i.role = 'input'
JOIN last_writes w ON w.type_name = i.type_name AND w.qualified_name = i.qualified_name
WHERE w.ended_at > b.ended_at GROUP BY 1, 2, 3, 4
