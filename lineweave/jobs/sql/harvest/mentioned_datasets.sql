-- The distinct datasets in the four relations of mentions, per execution.
SELECT execution_id, type_name, qualified_name, catalog_key, db_name, table_name FROM ({{named_tables}})
UNION SELECT execution_id, type_name, qualified_name, NULL, NULL, NULL FROM ({{named_paths}})
UNION SELECT execution_id, type_name, qualified_name, NULL, NULL, NULL FROM ({{named_jdbc_tables}})
UNION SELECT execution_id, type_name, qualified_name, NULL, NULL, NULL FROM ({{named_hbase_tables}})
