SELECT catalog_key, db_name, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start,
    count(*) FILTER (verdict LIKE 'save%') AS n_saves, count(*) FILTER (verdict = 'rename') AS n_renames,
    count(*) FILTER (verdict LIKE 'drop%') AS n_drops
FROM ({{judged_events}}) WHERE verdict IN ('save_db', 'save_table', 'rename', 'drop_db', 'drop_table')
GROUP BY 1, 2, 3
