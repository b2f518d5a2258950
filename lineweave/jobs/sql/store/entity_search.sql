WITH terms AS (
    SELECT DISTINCT call_id, type_name, cardinality(attributes) AS n_terms, unnest(map_entries(attributes)) AS term
    FROM store_calls WHERE op = 'find'
),
held AS (SELECT *, unnest(map_entries(entries)) AS term FROM ({{stored_entities}}))
SELECT call_id, qualified_name, h.type_name, changed_at
FROM terms t JOIN held h ON h.type_name = t.type_name AND h.term.key = t.term.key AND h.term.value = t.term.value
GROUP BY call_id, qualified_name, h.type_name, changed_at HAVING count(*) = min(n_terms)
