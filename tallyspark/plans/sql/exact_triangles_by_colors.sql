-- The number of triangles, which the coloring must not change.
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
)
SELECT count(*) AS triangles
FROM found
