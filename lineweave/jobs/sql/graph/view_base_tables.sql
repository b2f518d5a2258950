WITH edges AS MATERIALIZED (
    SELECT struct_pack(qn := view_qn, kind := view_type) AS src,
        struct_pack(qn := source_qn, kind := source_type) AS dst, source_is_view
    FROM ({{view_sources}})
)
SELECT src.kind AS view_type, src.qn AS view_qn, dst.kind AS base_type, dst.qn AS base_qn, hops AS depth
FROM ({{shortest_paths}}) SEMI JOIN (SELECT dst FROM edges WHERE NOT source_is_view) USING (dst)
WHERE hops > 0
