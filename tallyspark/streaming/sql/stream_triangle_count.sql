-- The edges and triangles that each day adds.
WITH edges AS (
    SELECT least(u, v) AS u, greatest(u, v) AS v, min(load_date) AS added
    FROM graph_edges
    WHERE u <> v
    GROUP BY 1, 2
),
found AS (
    SELECT greatest(a.added, b.added, c.added) AS added
    FROM edges a
    JOIN edges b ON b.u = a.v
    JOIN edges c ON c.u = a.u AND c.v = b.v
)
SELECT load_date,
    (SELECT count(*) FROM edges WHERE added = load_date) AS new_edges,
    (SELECT count(*) FROM found WHERE added = load_date) AS new_triangles,
    (SELECT count(*) FROM found WHERE added <= load_date) AS triangles
FROM (SELECT DISTINCT load_date FROM graph_edges)
