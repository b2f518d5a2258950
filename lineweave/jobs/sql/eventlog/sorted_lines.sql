-- Every distinct log line with its kind and, if it is complete, its JSON.
WITH parsed AS (
    SELECT DISTINCT ON (line_id) *, CASE WHEN json_valid(line) THEN line END AS doc FROM listener_log
),
named AS (
    SELECT *, CASE WHEN json_type(doc, '$.Event') = 'VARCHAR' THEN json_extract_string(doc, '$.Event') END AS event
    FROM parsed
)
SELECT *, CASE WHEN event IS NULL THEN 'malformed'
               WHEN starts_with(event, 'org.apache.spark.sql.catalyst.catalog.') THEN 'catalog'
               WHEN ends_with(event, 'SparkListenerSQLExecutionStart') THEN 'sql_start'
               WHEN ends_with(event, 'SparkListenerSQLExecutionEnd') THEN 'sql_end'
               WHEN ends_with(event, 'QueryProgressEvent') THEN 'progress'
               WHEN event = 'SparkListenerApplicationStart' THEN 'app_start' ELSE 'other' END AS kind
FROM named
