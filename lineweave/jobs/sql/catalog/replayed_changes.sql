-- The changes of each database and type applied one by one: every row holds the store before and after.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT c.*, dense_rank() OVER (ORDER BY type_name, catalog_key, split_part(db_name, '.', 1)) AS scope,
        row_number() OVER (same_scope ORDER BY c.ts, event_id) AS step, count(*) OVER same_scope AS last_step
    FROM ({{catalog_changes}}) c JOIN ({{catalog_event_triage}}) USING (event_id)
    WINDOW same_scope AS (PARTITION BY type_name, catalog_key, split_part(db_name, '.', 1))
),
replay(scope, step, store) AS (
    SELECT DISTINCT scope, 0::BIGINT, []::STRUCT(qn VARCHAR, name VARCHAR, owner VARCHAR, saved BIGINT,
                                                 changed BIGINT, changed_at TIMESTAMPTZ)[]
    FROM steps
    UNION ALL
    SELECT s.scope, s.step,
        CASE WHEN s.op = 'delete' THEN list_filter(store, lambda x: x.qn <> s.qualified_name)
             WHEN s.op = 'save' THEN list_append(list_filter(store, lambda x: x.qn <> s.qualified_name),
                 struct_pack(qn := s.qualified_name, name := s.name, owner := s.owner, saved := s.event_id,
                             changed := s.event_id, changed_at := s.ts))
             WHEN len(list_filter(store, lambda x: x.qn = s.qualified_name)) = 0 THEN store
             ELSE list_transform(list_filter(store, lambda x: x.qn <> s.new_qualified_name), lambda x:
                 CASE WHEN x.qn <> s.qualified_name THEN x
                      ELSE struct_pack(qn := s.new_qualified_name, name := s.name, owner := x.owner,
                                       saved := x.saved, changed := s.event_id, changed_at := s.ts) END) END
    FROM replay r JOIN steps s ON s.scope = r.scope AND s.step = r.step + 1
)
SELECT s.*, b.store AS store_before, a.store AS store_after
FROM steps s JOIN replay b ON b.scope = s.scope AND b.step = s.step - 1
JOIN replay a ON a.scope = s.scope AND a.step = s.step
