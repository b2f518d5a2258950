SELECT execution_id, type_name, qualified_name, command FROM ({{written_datasets}})
