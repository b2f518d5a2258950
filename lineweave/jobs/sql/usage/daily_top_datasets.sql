SELECT day, type_name,
    (row_number() OVER (PARTITION BY day, type_name ORDER BY n_reads DESC, qualified_name))::INTEGER AS place,
    qualified_name, n_reads
FROM (SELECT make_timestamp(epoch_us(ended_at))::DATE AS day, type_name, qualified_name,
          count(DISTINCT process_qn) AS n_reads
      FROM ({{dated_reads}}) GROUP BY 1, 2, 3)
QUALIFY place <= 10
