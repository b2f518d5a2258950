-- The distance from each node of the relation `edges` (src, dst) to each node it reaches, itself included.
WITH RECURSIVE found(src, dst, hops) USING KEY (src, dst) AS (
    SELECT node, node, 0 FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
    UNION ALL
    SELECT DISTINCT f.src, e.dst, f.hops + 1 FROM found f JOIN edges e ON e.src = f.dst
    ANTI JOIN recurring.found known ON known.src = f.src AND known.dst = e.dst
)
SELECT * FROM found
