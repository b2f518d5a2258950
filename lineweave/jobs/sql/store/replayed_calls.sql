-- The calls of each key applied one by one: every row holds the attributes before and after, null if absent.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY type_name, qualified_name) AS entity,
        row_number() OVER (same_key ORDER BY called_at, call_id) AS step, count(*) OVER same_key AS last_step
    FROM (SELECT DISTINCT ON (call_id) * REPLACE (coalesce(qualified_name, '') AS qualified_name,
                                                  coalesce(attributes, MAP {}) AS attributes) FROM store_calls)
    WINDOW same_key AS (PARTITION BY type_name, qualified_name)
),
replay(entity, step, state, saved, changed) AS (
    SELECT DISTINCT entity, 0::BIGINT, NULL::MAP(VARCHAR, VARCHAR), NULL::BIGINT, NULL::BIGINT FROM steps
    UNION ALL
    SELECT s.entity, s.step,
        CASE WHEN op = 'save' THEN attributes WHEN op = 'delete' THEN NULL
             WHEN op = 'update' AND state IS NOT NULL THEN map_concat(state, attributes) ELSE state END,
        CASE WHEN op = 'save' THEN call_id ELSE saved END,
        CASE WHEN op = 'save' OR (op IN ('update', 'delete') AND state IS NOT NULL) THEN call_id ELSE changed END
    FROM replay r JOIN steps s ON s.entity = r.entity AND s.step = r.step + 1
)
SELECT s.*, b.state AS entries_before, a.state AS entries, a.saved, a.changed,
    a.changed IS NOT DISTINCT FROM s.call_id AS effective
FROM steps s JOIN replay b ON b.entity = s.entity AND b.step = s.step - 1
JOIN replay a ON a.entity = s.entity AND a.step = s.step
