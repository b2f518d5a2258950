WITH folders AS (
    SELECT rtrim(qualified_name, '/') AS folder, count(DISTINCT process_qn) AS n_writers
    FROM ({{process_datasets}})
    WHERE role <> 'input' AND type_name IN ('hdfs_path', 'fs_path', 'spark_storagedesc') GROUP BY 1
),
placed AS (
    SELECT folder, process_qn, n_writers
    FROM ({{dated_reads}}) JOIN folders ON starts_with(qualified_name || '/', folder || '/')
    WHERE type_name IN ('hdfs_path', 'fs_path')
    QUALIFY row_number() OVER (PARTITION BY process_qn, qualified_name ORDER BY length(folder) DESC) = 1
)
SELECT folder, process_qn AS reader_qn, count(*) AS n_files, n_writers FROM placed GROUP BY ALL
