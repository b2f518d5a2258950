SELECT type_name, qualified_name, {{entries_text}} AS attributes, saved AS saved_call_id,
    changed AS changed_call_id, changed_at
FROM ({{stored_entities}})
