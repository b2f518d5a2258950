WITH placed AS (
    SELECT execution_id, table_id, exec_user, owner, ended_at
    FROM ({{dated_reads}}) f JOIN catalog_tables t
        ON starts_with(f.qualified_name || '/', rtrim(t.storage.location, '/') || '/')
    WHERE type_name IN ('hdfs_path', 'fs_path') AND t.storage.location <> ''
    QUALIFY row_number() OVER (PARTITION BY execution_id, qualified_name
                               ORDER BY length(rtrim(t.storage.location, '/')) DESC, table_id) = 1
)
SELECT execution_id, table_id, count(*) AS n_files, exec_user, owner, ended_at AS read_at FROM placed GROUP BY ALL
