WITH files AS (
    SELECT e.qualified_name, p.app_id, p.seen_at, string_split(e.name, '/')[2:] AS segments,
        regexp_extract(e.qualified_name, '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/?#]+)?') AS file_system
    FROM ({{path_entities}}) e JOIN paths p ON p.path_id = e.path_id
    WHERE starts_with(e.name, '/') AND e.name <> '/'
),
levels AS (SELECT *, unnest(range(len(segments))) AS depth FROM files)
SELECT file_system, '/' || coalesce(array_to_string(segments[1:depth], '/'), '') AS directory,
    depth::INTEGER AS depth, count(*) AS n_mentions, count(DISTINCT qualified_name) AS n_entities,
    count(DISTINCT app_id) AS n_apps, max(seen_at) AS last_seen_at
FROM levels GROUP BY 1, 2, 3
