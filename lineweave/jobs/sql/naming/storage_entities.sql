SELECT table_id, 'spark_storagedesc' AS type_name,
    catalog_key || '.' || db || '.' || tbl || '.storageFormat' AS qualified_name,
    storage.location AS location, storage.input_format AS input_format,
    storage.output_format AS output_format, storage.serde AS serde,
    coalesce(storage.compressed, false) AS compressed, {{entries_text}} AS parameters
FROM (SELECT *, storage.properties AS entries FROM catalog_tables)
