-- Vertices with exactly and with at least each degree.
WITH edges AS (
    SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v
    FROM graph_edges
    WHERE u <> v
),
ends AS (
    SELECT u AS vertex, v AS neighbor FROM edges
    UNION ALL
    SELECT v, u FROM edges
)
SELECT degree, count(*) AS n_vertices,
    (sum(count(*)) OVER (ORDER BY degree DESC))::BIGINT AS n_at_least
FROM (SELECT count(*) AS degree FROM ends GROUP BY vertex)
GROUP BY degree
