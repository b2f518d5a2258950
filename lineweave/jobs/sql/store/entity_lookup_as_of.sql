SELECT call_id, entries IS NOT NULL AS found, CASE WHEN entries IS NOT NULL THEN changed END AS version_call_id,
    CASE WHEN entries IS NOT NULL THEN {{entries_text}} END AS attributes
FROM ({{replayed_calls}}) WHERE op = 'get'
