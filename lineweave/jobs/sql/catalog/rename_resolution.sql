SELECT event_id, catalog_key || '.' || db_name || '.' || table_name AS old_qn,
    catalog_key || '.' || db_name || '.' || final_name AS final_qn, hops, fate
FROM ({{rename_walks}})
