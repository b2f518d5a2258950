-- The dataset graph with each end as one value that sorts by qualified name, then type.
SELECT struct_pack(qn := input_qn, kind := input_type) AS src, struct_pack(qn := output_qn, kind := output_type) AS dst
FROM ({{dataset_edges}})
