-- Triangles and clustering coefficient of each vertex.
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
degrees AS (
    SELECT vertex, count(*) AS degree
    FROM (SELECT unnest([u, v]) AS vertex FROM edges)
    GROUP BY vertex
),
corners AS (
    SELECT unnest([u, v, w]) AS corner FROM found
)
SELECT vertex, degree, count(corner) AS triangles,
    2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM degrees
LEFT JOIN corners ON corner = vertex
GROUP BY vertex, degree
