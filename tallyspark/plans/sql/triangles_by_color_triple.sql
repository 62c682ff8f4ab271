-- Triangles per sorted triple of vertex colors.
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
triangle_hashes AS (
    SELECT
        (1237 * (u % 8191 + 8191) + 4099) % 8191 AS u,
        (1237 * (v % 8191 + 8191) + 4099) % 8191 AS v,
        (1237 * (w % 8191 + 8191) + 4099) % 8191 AS w
    FROM found
)
SELECT triple[1]::INTEGER AS c1, triple[2]::INTEGER AS c2, triple[3]::INTEGER AS c3,
    count(*) AS triangles
FROM (SELECT list_sort([u % 4, v % 4, w % 4]) AS triple FROM triangle_hashes)
GROUP BY triple
