-- The rows of `logged` (app_id, execution_id, kind, db, item) with the names of their datasets.
WITH table_mentions AS (SELECT app_id, execution_id, db, item AS tbl FROM logged WHERE kind = 'table'),
path_mentions AS (SELECT app_id, execution_id, kind, item AS path FROM logged WHERE kind IN ('path', 'storage')),
jdbc_mentions AS (
    SELECT app_id, execution_id, item AS dbtable,
        (SELECT url FROM connections c WHERE c.app_id = l.app_id AND c.dbtable = l.item
         ORDER BY conn_id LIMIT 1) AS url
    FROM logged l WHERE kind = 'jdbc'
)
SELECT app_id, execution_id, type_name, qualified_name FROM ({{named_tables}})
UNION SELECT app_id, execution_id, CASE WHEN kind = 'path' THEN type_name ELSE 'spark_storagedesc' END,
    qualified_name FROM ({{named_paths}})
UNION SELECT app_id, execution_id, type_name, qualified_name FROM ({{named_jdbc_tables}})
