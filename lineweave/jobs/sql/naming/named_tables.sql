-- The rows of `table_mentions` (app_id, db, tbl, ...) with the names of their tables.
WITH apps AS (SELECT app_id FROM table_mentions),
folded AS (
    SELECT m.*, c.catalog_key, c.catalog_mode, c.cluster_name,
        CASE WHEN c.case_sensitive THEN coalesce(m.db, 'default')
             ELSE lower(coalesce(m.db, 'default')) END AS db_name,
        CASE WHEN c.case_sensitive THEN m.tbl ELSE lower(m.tbl) END AS table_name
    FROM table_mentions m JOIN ({{application_catalogs}}) c ON c.app_id = m.app_id
    WHERE m.tbl IS NOT NULL
)
SELECT *,
    CASE WHEN catalog_mode = 'remote' THEN 'hive_table' ELSE 'spark_table' END AS type_name,
    CASE WHEN catalog_mode = 'remote'
         THEN lower(db_name || '.' || table_name) || coalesce('@' || nullif(cluster_name, ''), '')
         ELSE catalog_key || '.' || db_name || '.' || table_name END AS qualified_name
FROM folded
