-- The sorted neighbors of each vertex.
WITH edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges
    WHERE u <> v
),
ends AS (
    SELECT u AS vertex, v AS neighbor FROM edges
    UNION ALL
    SELECT v, u FROM edges
)
SELECT vertex, count(*) AS degree, list(neighbor ORDER BY neighbor) AS neighbors
FROM ends
GROUP BY vertex
