WITH judged AS MATERIALIZED (
    SELECT e.* FROM ({{eventlog_executions}}) e LEFT JOIN app_settings s USING (app_id)
    WHERE s.enabled IS NOT FALSE AND status <> 'FAILED'
),
nodes AS MATERIALIZED (SELECT * FROM ({{eventlog_plan_nodes}}) SEMI JOIN judged USING (app_id, execution_id)),
suited AS MATERIALIZED ({{logged_writers}}),
writers AS (SELECT * FROM suited WHERE status = 'SUCCEEDED'),
logged AS MATERIALIZED ({{logged_outputs}}),
readers AS MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_matches(node_name, '^Scan [^ ]+ spark_catalog\.[^.]*\.') THEN 'table'
             WHEN regexp_matches(node_name, '(?s)^Scan JDBCRelation\(.*\) \[') THEN 'jdbc'
             WHEN starts_with(node_name, 'Scan ') THEN 'files' END AS scan,
        list_filter(string_split(regexp_extract(location, '(?s)\[(.*)\]', 1), ', '),
                    lambda path: path NOT IN ('', '...')) AS listed
    FROM nodes SEMI JOIN writers USING (app_id, execution_id)
),
jdbc AS (
    SELECT app_id, execution_id, node_name, regexp_extract(node_name, '(?s)\((.*)\) \[', 1) AS item
    FROM readers WHERE scan = 'jdbc'
    UNION ALL SELECT app_id, execution_id, node_name, item FROM logged WHERE kind = 'jdbc'
),
gaps AS (
    SELECT app_id, execution_id, 'no_plan' AS reason, '' AS detail
    FROM judged ANTI JOIN nodes USING (app_id, execution_id)
    UNION ALL SELECT app_id, execution_id, 'unknown_command', node_name
    FROM nodes ANTI JOIN suited USING (app_id, execution_id)
    WHERE node_no = 0 AND starts_with(node_name, 'Execute ')
        AND node_name[9:] NOT IN ('CreateViewCommand', 'CreateTableCommand', 'CreateDataSourceTableCommand')
    UNION ALL SELECT app_id, execution_id, 'unfinished', node_name FROM suited WHERE status = 'UNFINISHED'
    UNION ALL SELECT app_id, execution_id, 'missing_output', node_name
    FROM writers ANTI JOIN ({{named_log_mentions}}) USING (app_id, execution_id)
    UNION ALL SELECT app_id, execution_id, 'unnamed_input', node_name FROM readers
    WHERE CASE WHEN scan = 'files' THEN len(list_filter(listed, lambda path: NOT contains(path, ' '))) > 0
               WHEN node_name = 'Execute LoadDataCommand'
                   THEN regexp_full_match(string_split(simple_string, ', ')[2], '[^ ]+')
               WHEN node_name = 'Execute CreateTableLikeCommand'
                   THEN len(regexp_extract_all(simple_string, '`spark_catalog`\.`[^`]*`\.`[^`]*`')) > 1
               ELSE true END IS NOT TRUE
    UNION ALL SELECT app_id, execution_id, 'missing_url', node_name FROM jdbc j
    WHERE (SELECT url FROM connections c WHERE c.app_id = j.app_id AND c.dbtable = j.item
           ORDER BY conn_id LIMIT 1) IS NULL
    UNION ALL SELECT app_id, execution_id, 'shortened_paths', node_name FROM readers
    WHERE scan = 'files' AND len(listed) < try_cast(regexp_extract(location, '\((\d+) paths\)', 1) AS BIGINT)
)
SELECT app_id, execution_id, reason, detail, count(*) AS n FROM gaps GROUP BY ALL
