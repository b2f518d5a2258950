-- The rows of `path_mentions` (app_id, path, ...) whose path names something, with that name.
WITH placed AS (
    SELECT m.*, s.default_fs,
        CASE WHEN starts_with(m.path, '/') THEN m.path
             ELSE coalesce(s.working_dir, '/') || '/' || m.path END AS unclean
    FROM path_mentions m LEFT JOIN app_settings s ON s.app_id = m.app_id
    WHERE m.path <> '' AND NOT contains(m.path, ' ')
),
qualified AS (
    SELECT * EXCLUDE (default_fs, unclean),
        CASE WHEN regexp_matches(path, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN path
             ELSE CASE WHEN default_fs IS NULL OR starts_with(default_fs, 'file:') THEN 'file:'
                       ELSE rtrim(default_fs, '/') END || {{cleaned_path}} END AS qualified_name
    FROM placed
)
SELECT *, CASE WHEN starts_with(qualified_name, 'hdfs:') THEN 'hdfs_path' ELSE 'fs_path' END AS type_name
FROM qualified
