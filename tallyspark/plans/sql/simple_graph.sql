-- Every undirected edge once.
SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
FROM graph_edges
WHERE u <> v
