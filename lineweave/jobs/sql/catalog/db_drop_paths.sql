WITH drops AS (
    SELECT *, coalesce(lag(verdict) OVER (PARTITION BY app_id, db_name ORDER BY ts, event_id)
                       = 'remember_db', false) AS prepared
    FROM ({{judged_events}}) WHERE verdict IN ('remember_db', 'drop_db') QUALIFY verdict = 'drop_db'
),
path_mentions AS (
    SELECT event_id, app_id, location AS path
    FROM drops e JOIN catalog_databases d ON d.catalog_key = e.catalog_key AND d.name = e.db_name
    WHERE prepared QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY db_id) = 1
)
SELECT event_id, catalog_key || '.' || db_name AS db_qn, prepared, type_name AS path_type,
    qualified_name AS path_qn
FROM drops LEFT JOIN ({{named_paths}}) USING (event_id)
