-- Sizes of the single-color and color-triple subgraphs.
WITH edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges
    WHERE u <> v
),
edge_hashes AS (
    SELECT
        (1237 * (u % 8191 + 8191) + 4099) % 8191 AS u,
        (1237 * (v % 8191 + 8191) + 4099) % 8191 AS v
    FROM edges
),
settings AS (
    SELECT unnest([2, 4, 8, 16]) AS colors
),
by_color AS (
    SELECT colors, count(*) AS n
    FROM settings, edge_hashes
    WHERE u % colors = v % colors
    GROUP BY colors, u % colors
),
by_triple AS (
    SELECT colors, count(*) AS n
    FROM (SELECT colors, unnest(range(colors)) AS third FROM settings), edge_hashes
    GROUP BY colors, list_sort([u % colors, v % colors, third])
)
SELECT colors,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM by_color WHERE colors = s.colors) AS kept_edges,
    (SELECT coalesce(max(n), 0) FROM by_color WHERE colors = s.colors) AS max_color_edges,
    (SELECT count(*) FROM by_triple WHERE colors = s.colors) AS n_triples,
    (SELECT coalesce(max(n), 0) FROM by_triple WHERE colors = s.colors) AS max_triple_edges
FROM settings s
