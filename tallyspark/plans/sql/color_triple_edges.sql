-- Each complete row under the four color triples that can hold its triangles.
WITH copies AS (
    SELECT u, v, list_sort([
        (1237 * (u % 8191 + 8191) + 4099) % 8191 % 4,
        (1237 * (v % 8191 + 8191) + 4099) % 8191 % 4,
        unnest(range(4))
    ]) AS triple
    FROM graph_edges
    WHERE u IS NOT NULL AND v IS NOT NULL
)
SELECT triple[1]::INTEGER AS c1, triple[2]::INTEGER AS c2, triple[3]::INTEGER AS c3, u, v
FROM copies
