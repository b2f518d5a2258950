WITH datasets AS ({{process_datasets}})
SELECT i.process_qn, i.type_name AS input_type, i.qualified_name AS input_qn,
    o.type_name AS output_type, o.qualified_name AS output_qn, o.ended_at
FROM datasets i JOIN datasets o ON o.process_qn = i.process_qn
WHERE i.role = 'input' AND o.role = 'output'
