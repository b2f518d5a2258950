SELECT app_id, kind, count(*) AS n_lines, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM ({{sorted_lines}}) GROUP BY ALL
