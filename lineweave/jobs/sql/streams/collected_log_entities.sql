-- The catalog entities and processes of the logs, with catalog events dated by the lines before them.
WITH clock AS (
    SELECT line_id,
        coalesce(max(greatest(try_cast(json_extract_string(doc, '$.time') AS BIGINT),
                              try_cast(json_extract_string(doc, '$.Timestamp') AS BIGINT)))
            OVER (PARTITION BY app_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS millis
    FROM ({{sorted_lines}}) WHERE kind <> 'malformed'
),
catalog_events AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY app_id, line_id) AS event_id, make_timestamptz(millis * 1000) AS ts,
        e.* EXCLUDE (ts)
    FROM ({{eventlog_catalog_events}}) e JOIN clock USING (line_id)
),
saved AS (
    SELECT e.*, catalog_key || '.' || db_name AS db_qn,
        catalog_key || '.' || db_name || '.' || table_name AS saved_table
    FROM ({{catalog_entities}}) e JOIN ({{catalog_event_triage}}) ON event_id = saved_event_id
),
crawled_tables AS (
    SELECT t.qualified_name, schema_desc, location
    FROM ({{table_entities}}) t JOIN ({{storage_entities}}) USING (table_id)
    QUALIFY row_number() OVER (PARTITION BY t.qualified_name ORDER BY table_id) = 1
),
crawled_databases AS (
    SELECT catalog_key || '.' || name AS qualified_name, location FROM catalog_databases
    QUALIFY row_number() OVER (PARTITION BY qualified_name ORDER BY db_id) = 1
)
SELECT type_name, s.qualified_name, name, owner, changed_at, NULL::VARCHAR AS inputs, NULL::VARCHAR AS outputs,
    CASE type_name WHEN 'spark_table' THEN schema_desc END AS schema_desc,
    CASE type_name WHEN 'spark_db' THEN d.location WHEN 'spark_storagedesc' THEN t.location END AS location,
    CASE type_name WHEN 'spark_table' THEN db_qn END AS db_qn,
    CASE type_name WHEN 'spark_table' THEN s.qualified_name || '.storageFormat' END AS sd_qn
FROM saved s LEFT JOIN crawled_tables t ON t.qualified_name = saved_table
LEFT JOIN crawled_databases d ON d.qualified_name = s.db_qn
UNION ALL
SELECT 'spark_process', process_qn, name, curr_user, ended_at, inputs, outputs, NULL, NULL, NULL, NULL
FROM ({{eventlog_process_entities}})
