-- The rows of `jdbc_mentions` (url, dbtable, ...) with the names of their tables.
WITH sorted AS (
    SELECT *, coalesce(nullif(regexp_extract(url,
        '^jdbc:(db2|derby|mariadb|mysql|oracle|postgresql|sqlserver|teradata)', 1), ''),
        'unsupported') AS dialect
    FROM jdbc_mentions
),
parsed AS (
    SELECT *, coalesce(dbtable, '') AS name,
        CASE WHEN dialect IN ('db2', 'mariadb', 'mysql', 'postgresql')
                 THEN string_split(string_split(url, '/')[-1], '?')[1]
             WHEN dialect = 'derby' THEN string_split(
                 string_split(url, CASE WHEN contains(url, '/') THEN '/' ELSE ':' END)[-1], ';')[1]
             WHEN dialect = 'oracle' THEN string_split(url, ':')[-1]
             WHEN dialect = 'sqlserver' THEN split_part(split_part(url, ';databaseName=', 2), ';', 1)
             WHEN dialect = 'teradata' THEN split_part(split_part(url, '/DATABASE=', 2), '/', 1)
             ELSE '' END AS database_name
    FROM sorted
)
SELECT *, 'rdbms_table' AS type_name, lower(database_name || '.' || name) AS qualified_name FROM parsed
