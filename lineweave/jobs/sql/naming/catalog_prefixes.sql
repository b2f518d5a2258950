WITH apps AS (SELECT app_id FROM app_settings)
SELECT app_id, catalog_mode, catalog_key, catalog_key || '.' AS prefix, collecting
FROM ({{application_catalogs}})
