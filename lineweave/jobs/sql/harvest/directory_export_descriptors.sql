SELECT qualified_name, e.execution_id, ended_at AS exported_at, out_path AS location, provider,
    CASE WHEN cardinality(options) > 0 THEN '[' || array_to_string(list_transform(
        list_sort(map_entries(options)), lambda x: x.key || '=' || coalesce(x.value, 'null')), ', ') || ']'
    END AS storage_properties,
    count(*) OVER (PARTITION BY qualified_name) AS n_exports
FROM ({{execution_outputs}}) o JOIN ({{judged_executions}}) e ON e.execution_id = o.execution_id
WHERE o.command = 'InsertIntoDataSourceDirCommand'
QUALIFY row_number() OVER (PARTITION BY qualified_name ORDER BY ended_at DESC, e.execution_id DESC) = 1
