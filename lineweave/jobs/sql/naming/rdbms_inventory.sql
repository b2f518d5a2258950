WITH jdbc_mentions AS (SELECT * FROM connections)
SELECT dialect, qualified_name, arg_max(name, conn_id) AS name, count(*) AS n_connections,
    count(DISTINCT app_id) AS n_apps, count(DISTINCT coalesce(url, '')) AS n_urls,
    min(conn_id) AS first_conn_id, max(conn_id) AS last_conn_id
FROM ({{named_jdbc_tables}}) GROUP BY dialect, qualified_name
