-- The rows of execution_inputs with the columns of their executions.
SELECT * FROM ({{execution_inputs}}) JOIN ({{judged_executions}}) USING (execution_id)
