-- Five coloring estimates and their running median.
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
runs(run, a, b) AS (
    VALUES (1, 1237, 4099), (2, 5021, 77), (3, 311, 6007), (4, 7333, 2048), (5, 2718, 3141)
),
estimates AS (
    SELECT run, 16 * count(u) AS estimate
    FROM runs
    LEFT JOIN found
        ON (a * (u % 8191 + 8191) + b) % 8191 % 4 = (a * (v % 8191 + 8191) + b) % 8191 % 4
        AND (a * (u % 8191 + 8191) + b) % 8191 % 4 = (a * (w % 8191 + 8191) + b) % 8191 % 4
    GROUP BY run
)
SELECT run, estimate, floor(median(estimate) OVER (ORDER BY run))::BIGINT AS median_estimate
FROM estimates
