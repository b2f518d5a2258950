WITH reports AS (
    SELECT line_id, l.app_id, json_extract_string(doc, '$.progress.id') AS query_id,
        try_cast(json_extract_string(doc, '$.progress.batchId') AS BIGINT) AS batch_id,
        coalesce(try_cast(json_extract_string(doc, '$.progress.numInputRows') AS BIGINT), 0) AS input_rows,
        json_extract_string(doc, '$.progress.sink.description') AS sink
    FROM ({{sorted_lines}}) l LEFT JOIN app_settings s ON s.app_id = l.app_id
    WHERE kind = 'progress' AND s.enabled IS NOT FALSE
),
path_mentions AS (
    SELECT *, sink[strpos(sink, '[') + 1:strpos(sink, ']') - 1] AS path FROM reports
    WHERE query_id IS NOT NULL AND batch_id IS NOT NULL AND contains(sink, 'FileSink')
        AND strpos(sink, '[') BETWEEN 1 AND strpos(sink, ']')
),
batches AS (
    SELECT app_id, query_id, qualified_name, type_name, batch_id, arg_max(input_rows, line_id) AS input_rows
    FROM ({{named_paths}}) GROUP BY ALL
)
SELECT app_id, query_id, qualified_name, type_name, count(*) AS n_batches, max(batch_id) AS last_batch_id,
    sum(input_rows)::BIGINT AS n_input_rows
FROM batches GROUP BY ALL
