SELECT type_name, e.qn AS qualified_name, e.name AS name, e.owner AS owner, e.saved AS saved_event_id,
    e.changed AS changed_event_id, e.changed_at AS changed_at
FROM (SELECT type_name, unnest(store_after) AS e FROM ({{replayed_changes}}) WHERE step = last_step)
