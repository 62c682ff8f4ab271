-- Edges and triangles within each color, and the estimate from their sum.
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
edge_hashes AS (
    SELECT
        (1237 * (u % 8191 + 8191) + 4099) % 8191 AS u,
        (1237 * (v % 8191 + 8191) + 4099) % 8191 AS v
    FROM edges
),
triangle_hashes AS (
    SELECT
        (1237 * (u % 8191 + 8191) + 4099) % 8191 AS u,
        (1237 * (v % 8191 + 8191) + 4099) % 8191 AS v,
        (1237 * (w % 8191 + 8191) + 4099) % 8191 AS w
    FROM found
),
classes AS (
    SELECT color,
        (SELECT count(*) FROM edge_hashes WHERE u % 4 = color AND v % 4 = color) AS n_edges,
        (
            SELECT count(*)
            FROM triangle_hashes
            WHERE u % 4 = color AND v % 4 = color AND w % 4 = color
        ) AS triangles
    FROM (SELECT unnest([0, 1, 2, 3]) AS color)
)
SELECT *, (16 * sum(triangles) OVER ())::BIGINT AS estimate
FROM classes
