WITH table_mentions AS (
    SELECT t.table_id, p.app_id, t.db, t.tbl
    FROM catalog_tables t JOIN ({{catalog_prefixes}}) p ON p.catalog_key = t.catalog_key
),
names AS (
    SELECT table_id, type_name, qualified_name, count(*) AS n_apps FROM ({{named_tables}}) GROUP BY ALL
)
SELECT *, count(*) OVER same AS n_tables, count(*) OVER same > 1 AS collides
FROM names WINDOW same AS (PARTITION BY type_name, qualified_name)
