WITH jdbc_mentions AS (SELECT conn_id, url, dbtable FROM connections)
SELECT conn_id, dialect, database_name, type_name, qualified_name, name FROM ({{named_jdbc_tables}})
