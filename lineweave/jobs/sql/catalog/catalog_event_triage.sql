SELECT event_id, verdict, catalog_key, db_name, table_name, new_table_name FROM ({{judged_events}})
