WITH reads AS ({{execution_inputs}}), writes AS ({{execution_outputs}})
SELECT * FROM ({{process_roles}})
