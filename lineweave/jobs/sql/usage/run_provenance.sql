WITH datasets AS ({{process_datasets}}), writes AS (SELECT * FROM datasets WHERE role <> 'input')
SELECT r.process_qn, r.type_name, r.qualified_name, w.process_qn AS writer_qn, w.ended_at AS written_at,
    (epoch_us(r.started_at) - epoch_us(w.ended_at)) // 1000000 AS age_seconds
FROM datasets r LEFT JOIN writes w
    ON w.type_name = r.type_name AND w.qualified_name = r.qualified_name AND w.ended_at < r.started_at
WHERE r.role = 'input'
QUALIFY row_number() OVER (PARTITION BY r.process_qn, r.type_name, r.qualified_name
                           ORDER BY w.ended_at DESC, w.process_qn DESC) = 1
