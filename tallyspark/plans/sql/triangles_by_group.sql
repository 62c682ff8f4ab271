-- Edges and triangles within each delivery.
WITH edges AS (
    SELECT DISTINCT load_date, least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges
    WHERE u <> v
),
found AS (
    SELECT a.load_date, a.u, a.v, b.v AS w
    FROM edges a
    JOIN edges b ON b.load_date = a.load_date AND b.u = a.v
    JOIN edges c ON c.load_date = a.load_date AND c.u = a.u AND c.v = b.v
)
SELECT load_date, count(*) AS n_edges,
    (SELECT count(*) FROM found WHERE found.load_date = edges.load_date) AS triangles
FROM edges
GROUP BY load_date
