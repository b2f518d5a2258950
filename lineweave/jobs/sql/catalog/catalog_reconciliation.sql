WITH stored AS (
    SELECT catalog_key, db_name, t.name AS tbl, true AS in_store
    FROM ({{catalog_entities}}) t JOIN ({{catalog_event_triage}}) s ON s.event_id = t.saved_event_id
    WHERE t.type_name = 'spark_table'
),
crawled AS (SELECT DISTINCT catalog_key, db AS db_name, tbl, true AS in_crawl FROM catalog_tables)
SELECT catalog_key, db_name, count(*) FILTER (in_store AND in_crawl) AS n_both,
    count(*) FILTER (in_crawl IS NULL) AS n_store_only, count(*) FILTER (in_store IS NULL) AS n_crawl_only
FROM stored FULL JOIN crawled USING (catalog_key, db_name, tbl) GROUP BY 1, 2
