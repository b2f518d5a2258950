WITH RECURSIVE touches AS MATERIALIZED ({{name_events}}),
steps AS MATERIALIZED (
    SELECT r.*, coalesce(n.effect, 'live') AS fate, n.event_id AS next_id
    FROM touches r LEFT JOIN touches n ON n.catalog_key = r.catalog_key AND n.db_name = r.db_name
        AND n.table_name = r.new_table_name AND (n.ts, n.event_id) > (r.ts, r.event_id)
    WHERE r.effect = 'moved' QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY n.ts, n.event_id) = 1
),
walks AS (
    SELECT event_id, catalog_key, db_name, table_name, new_table_name AS final_name, 1 AS hops, fate, next_id
    FROM steps
    UNION ALL
    SELECT w.event_id, w.catalog_key, w.db_name, w.table_name, s.new_table_name, hops + 1, s.fate, s.next_id
    FROM walks w JOIN steps s ON s.event_id = w.next_id WHERE w.fate = 'moved'
)
SELECT * FROM walks WHERE fate <> 'moved'
