WITH touched AS (
    SELECT row_number() OVER () AS id, d.*, e.app_id, e.ended_at
    FROM (SELECT *, true AS is_input FROM ({{read_datasets}})
          UNION ALL BY NAME SELECT *, false AS is_input FROM ({{written_datasets}})) d
    JOIN ({{judged_executions}}) e USING (execution_id)
),
decided AS (
    SELECT t.id, n.effect, n.event_id
    FROM touched t JOIN ({{name_events}}) n USING (catalog_key, db_name, table_name)
    WHERE n.ts >= t.ended_at AND (t.is_input OR n.verdict <> 'save_table')
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY n.ts, n.event_id) = 1
),
table_mentions AS (
    SELECT execution_id, is_input, app_id, t.db_name AS db, coalesce(w.final_name, t.table_name) AS tbl
    FROM touched t LEFT JOIN decided d ON d.id = t.id AND d.effect = 'moved'
    LEFT JOIN ({{rename_walks}}) w ON w.event_id = d.event_id
),
restated AS (
    SELECT execution_id, is_input, type_name, qualified_name FROM ({{named_tables}})
    UNION SELECT execution_id, is_input, type_name, qualified_name FROM touched WHERE table_name IS NULL
),
reads AS (SELECT * FROM restated WHERE is_input),
writes AS (SELECT * FROM restated WHERE NOT is_input),
datasets AS ({{process_roles}})
SELECT i.type_name AS input_type, i.qualified_name AS input_qn, o.type_name AS output_type,
    o.qualified_name AS output_qn, count(*) AS n_processes, min(o.ended_at) AS first_seen,
    max(o.ended_at) AS last_seen
FROM datasets i JOIN datasets o USING (process_qn) WHERE i.role = 'input' AND o.role = 'output'
GROUP BY ALL
