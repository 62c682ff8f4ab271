-- The color of each vertex.
WITH vertices AS (
    SELECT DISTINCT unnest([u, v]) AS vertex
    FROM graph_edges
    WHERE u IS NOT NULL AND v IS NOT NULL
)
SELECT vertex, ((1237 * (vertex % 8191 + 8191) + 4099) % 8191 % 4)::INTEGER AS color
FROM vertices
