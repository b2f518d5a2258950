SELECT DISTINCT execution_id, type_name, qualified_name FROM ({{read_datasets}})
