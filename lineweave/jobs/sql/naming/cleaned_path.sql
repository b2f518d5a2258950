-- The column `unclean` without empty, '.' and '..' segments.
coalesce(nullif(list_reduce(
    list_prepend('', list_filter(string_split(unclean, '/'), lambda s: s NOT IN ('', '.'))),
    lambda done, s: CASE WHEN s = '..' THEN regexp_replace(done, '/[^/]*$', '')
                         ELSE done || '/' || s END), ''), '/')
