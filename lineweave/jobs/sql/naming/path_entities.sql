WITH path_mentions AS (SELECT path_id, app_id, path FROM paths),
parts AS (
    SELECT *, regexp_extract(qualified_name, '^hdfs://([^/?#]*)', 1) AS authority,
        regexp_extract(qualified_name, '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)', 3) AS unclean
    FROM ({{named_paths}})
)
SELECT p.path_id, type_name, qualified_name,
    lower(CASE WHEN unclean <> '' THEN {{cleaned_path}} ELSE qualified_name END) AS name,
    nullif(authority, '') AS cluster_name
FROM paths p LEFT JOIN parts ON parts.path_id = p.path_id
