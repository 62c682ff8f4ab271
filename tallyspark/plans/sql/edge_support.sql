-- Triangles on each edge.
WITH edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges
    WHERE u <> v
),
found AS (
    SELECT a.u, a.v, b.v AS w
    FROM edges a
    JOIN edges b ON b.u = a.v
    JOIN edges c ON c.u = a.u AND c.v = b.v
),
sides AS (
    SELECT unnest([u, u, v]) AS low, unnest([v, w, w]) AS high FROM found
)
SELECT u, v, count(low) AS triangles
FROM edges
LEFT JOIN sides ON low = u AND high = v
GROUP BY u, v
