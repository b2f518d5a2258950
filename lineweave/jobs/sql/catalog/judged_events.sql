-- Every distinct catalog event with its verdict and folded names.
WITH apps AS (SELECT app_id FROM catalog_events),
folded AS (
    SELECT e.*, c.catalog_key, c.collecting, c.app_user,
        CASE WHEN case_sensitive THEN db ELSE lower(db) END AS db_name,
        CASE WHEN case_sensitive THEN name ELSE lower(name) END AS table_name,
        CASE WHEN case_sensitive THEN new_name ELSE lower(new_name) END AS new_table_name
    FROM (SELECT DISTINCT ON (event_id) * FROM catalog_events) e JOIN ({{application_catalogs}}) c USING (app_id)
)
SELECT *,
    CASE WHEN NOT collecting THEN 'disabled'
         WHEN (event LIKE '%TablePreEvent' OR event LIKE '%DatabasePreEvent')
              AND event <> 'DropDatabasePreEvent' THEN 'no_op'
         WHEN event = 'AlterTableEvent' AND alter_kind IS DISTINCT FROM 'table' THEN 'ignored_alter'
         WHEN event NOT IN ('CreateDatabaseEvent', 'AlterDatabaseEvent', 'DropDatabasePreEvent',
              'DropDatabaseEvent', 'CreateTableEvent', 'AlterTableEvent', 'RenameTableEvent',
              'DropTableEvent') THEN 'unknown'
         WHEN db_name IS NULL OR (event LIKE '%TableEvent' AND table_name IS NULL)
              OR (event = 'RenameTableEvent' AND (new_table_name IS NULL OR new_table_name = table_name))
              THEN 'invalid'
         WHEN event IN ('CreateDatabaseEvent', 'AlterDatabaseEvent') THEN 'save_db'
         WHEN event = 'DropDatabasePreEvent' THEN 'remember_db'
         WHEN event = 'DropDatabaseEvent' THEN 'drop_db'
         WHEN event = 'RenameTableEvent' THEN 'rename'
         WHEN event = 'DropTableEvent' THEN 'drop_table'
         ELSE 'save_table' END AS verdict
FROM folded
