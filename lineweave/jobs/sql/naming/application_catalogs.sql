-- Settings and catalog of each application in the relation `apps`, listed in app_settings or not.
WITH moded AS (
    SELECT a.app_id, s.* EXCLUDE (app_id),
        CASE WHEN s.hive_enabled IS NOT TRUE THEN 'in_memory'
             WHEN trim(s.metastore_uris, ' ') <> '' THEN 'remote'
             WHEN s.jdo_driver = 'org.apache.derby.jdbc.EmbeddedDriver' THEN 'embedded'
             ELSE 'local' END AS catalog_mode
    FROM (SELECT DISTINCT app_id FROM apps) a LEFT JOIN app_settings s ON s.app_id = a.app_id
)
SELECT *, enabled IS NOT FALSE AS collecting,
    CASE catalog_mode WHEN 'remote' THEN trim(metastore_uris, ' ')
                      WHEN 'local' THEN coalesce(jdo_url, 'null')
                      ELSE app_id END AS catalog_key
FROM moded
