SELECT line_id, app_id, logged_at AS ts, event[length('org.apache.spark.sql.catalyst.catalog.') + 1:] AS event,
    json_extract_string(doc, '$.database') AS db, json_extract_string(doc, '$.name') AS name,
    json_extract_string(doc, '$.newName') AS new_name, json_extract_string(doc, '$.kind') AS alter_kind
FROM ({{sorted_lines}}) WHERE kind = 'catalog'
