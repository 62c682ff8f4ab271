-- The rows that have both ends.
SELECT count(*) AS n_edges
FROM graph_edges
WHERE u IS NOT NULL AND v IS NOT NULL
