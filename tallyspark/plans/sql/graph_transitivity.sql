-- Wedges and triangles of each edge file.
WITH fields AS (
    SELECT dataset, line_id,
        regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*,[ \t]*[+-]?[0-9]+[ \t]*') AS well_formed,
        try_cast(split_part(line, ',', 1) AS BIGINT) AS u,
        try_cast(split_part(line, ',', 2) AS BIGINT) AS v
    FROM edge_lines
),
parsed AS (
    SELECT *, u IS NOT NULL AND v IS NOT NULL AND well_formed AS valid FROM fields
),
edges AS (
    SELECT DISTINCT dataset, least(u, v) AS u, greatest(u, v) AS v
    FROM parsed
    WHERE valid AND u <> v
),
found AS (
    SELECT a.dataset, a.u, a.v, b.v AS w
    FROM edges a
    JOIN edges b ON b.dataset = a.dataset AND b.u = a.v
    JOIN edges c ON c.dataset = a.dataset AND c.u = a.u AND c.v = b.v
),
degrees AS (
    SELECT dataset, vertex, count(*) AS degree
    FROM (SELECT dataset, unnest([u, v]) AS vertex FROM edges)
    GROUP BY dataset, vertex
)
SELECT files.dataset, count(vertex) AS n_vertices,
    coalesce(sum(degree) // 2, 0)::BIGINT AS n_edges,
    coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges,
    coalesce(any_value(n_found), 0) AS triangles,
    3 * triangles / nullif(wedges, 0) AS transitivity
FROM (SELECT DISTINCT dataset FROM edge_lines) files
LEFT JOIN degrees USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS n_found FROM found GROUP BY dataset) USING (dataset)
GROUP BY files.dataset
