WITH datasets AS ({{process_datasets}}),
sources AS (SELECT * FROM datasets WHERE role = 'input' AND type_name NOT IN ('hdfs_path', 'fs_path')),
steps AS (
    SELECT type_name, qualified_name, process_qn, ended_at AS changed_at,
        lag(process_qn) OVER (PARTITION BY type_name, qualified_name ORDER BY ended_at, process_qn) AS previous_qn
    FROM datasets WHERE role <> 'input' QUALIFY previous_qn IS NOT NULL
),
later AS (SELECT w.*, s.type_name AS source_type, s.qualified_name AS source_qn
          FROM steps w JOIN sources s ON s.process_qn = w.process_qn),
earlier AS (SELECT w.*, s.type_name AS source_type, s.qualified_name AS source_qn
            FROM steps w JOIN sources s ON s.process_qn = w.previous_qn)
SELECT type_name, qualified_name, process_qn, source_type, source_qn, change, previous_qn, changed_at
FROM (SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
      UNION ALL SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later))
