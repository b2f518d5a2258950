-- What the roots of the rows of `writers` name as their output, as rows for `logged`.
WITH kinds AS (
    SELECT *, string_split(regexp_extract(text, '`spark_catalog`\.`[^`]*`\.`[^`]*`'), '`') AS target,
        CASE WHEN len(target) > 1 THEN 'table'
             WHEN text LIKE '%Storage(Location: %)%' THEN 'location'
             WHEN text LIKE '%dbtable=%]%' THEN 'jdbc'
             WHEN node_name = 'Execute InsertIntoHadoopFsRelationCommand' THEN 'path' END AS offered
    FROM writers
)
SELECT app_id, execution_id, node_name, target[4] AS db,
    CASE WHEN offered <> 'location' THEN offered
         WHEN node_name = 'Execute InsertIntoDataSourceDirCommand' THEN 'storage' ELSE 'path' END AS kind,
    CASE offered WHEN 'table' THEN target[6]
                 WHEN 'location' THEN split_part(split_part(text, 'Storage(Location: ', 2), ')', 1)
                 WHEN 'jdbc' THEN split_part(split_part(text, 'dbtable=', 2), ']', 1)
                 ELSE split_part(text[length(node_name) + 2:], ', ', 1) END AS item
FROM kinds WHERE offered IS NOT NULL
