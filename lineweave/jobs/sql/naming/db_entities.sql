WITH owners AS (
    SELECT catalog_key, db_name, app_user FROM ({{judged_events}}) WHERE verdict = 'save_db'
    QUALIFY row_number() OVER (PARTITION BY catalog_key, db_name ORDER BY ts DESC, event_id DESC) = 1
)
SELECT db_id, 'spark_db' AS type_name, d.catalog_key || '.' || name AS qualified_name, name,
    coalesce(description, '') AS description, location, {{entries_text}} AS parameters,
    app_user AS owner, 'USER' AS owner_type
FROM (SELECT *, properties AS entries FROM catalog_databases) d
LEFT JOIN owners o ON o.catalog_key = d.catalog_key AND o.db_name = d.name
