SELECT execution_id, verdict, tracked, process_qn FROM ({{judged_executions}})
