-- Colors halved from 1024 until 1000 triangles survive.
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
rounds AS (
    SELECT colors,
        (SELECT count(*) FROM edge_hashes WHERE u % colors = v % colors) AS kept_edges,
        (
            SELECT count(*)
            FROM triangle_hashes
            WHERE u % colors = v % colors AND u % colors = w % colors
        ) AS kept_triangles
    FROM (SELECT (1 << unnest(range(11)))::INTEGER AS colors)
),
last_round AS (
    SELECT max(colors) AS last_colors FROM rounds WHERE kept_triangles >= 1000 OR colors = 1
)
SELECT rounds.*, kept_triangles * colors * colors AS estimate, colors = last_colors AS is_final
FROM rounds, last_round
WHERE colors >= last_colors
