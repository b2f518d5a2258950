WITH buckets AS (
    SELECT * EXCLUDE (entries), CASE WHEN entries IS NOT NULL THEN {{entries_text}} END AS bucket_text
    FROM (SELECT *, bucket_spec AS entries FROM catalog_tables)
)
SELECT table_id, catalog_key || '.' || db || '.' || tbl AS qualified_name, tbl AS name,
    coalesce(table_type, 'MANAGED') AS table_type, coalesce(provider, '') AS provider,
    'struct<' || coalesce(array_to_string(list_transform("columns",
        lambda c: coalesce(c.name, '') || ':' || coalesce(c.type, '')), ','), '') || '>' AS schema_desc,
    CASE WHEN tracks_partitions THEN 'Catalog' END AS partition_provider,
    coalesce(array_to_string(partition_columns, ','), '') AS partition_columns,
    bucket_text AS bucket_spec, owner, 'USER' AS owner_type, create_time, {{entries_text}} AS parameters,
    comment, coalesce(array_to_string(unsupported_features, ','), '') AS unsupported_features,
    catalog_key || '.' || db AS db_qn,
    EXISTS (SELECT 1 FROM catalog_databases d WHERE d.catalog_key = t.catalog_key AND d.name = t.db) AS db_known,
    catalog_key || '.' || db || '.' || tbl || '.storageFormat' AS sd_qn
FROM (SELECT *, properties AS entries FROM buckets) t
