-- Every row of each feed's sketch of the items in the interval, and the second moment it gives.
WITH parsed AS (
    SELECT port,
        CASE WHEN regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*')
            THEN try_cast(line AS BIGINT)::HUGEINT
        END AS x
    FROM stream_lines
),
cells AS (
    SELECT port, sketch_row, (a * x + b) % 2147483647 % 1024 AS bucket, count(*) AS n_items,
        sum(1 - 2 * ((s3 * x * x * x + s2 * x * x + s1 * x + s0) % 2147483647 % 2)) AS counter
    FROM (SELECT * FROM parsed WHERE x BETWEEN 1 AND 1000000000), sketch_hashes
    GROUP BY ALL
),
sketch_rows AS (
    SELECT port, sketch_row, list(coalesce(counter, 0)::BIGINT ORDER BY bucket) AS counters,
        coalesce(sum(n_items), 0)::BIGINT AS n_in_range, sum(counter * counter)::DOUBLE AS squares
    FROM (
        SELECT port, sketch_row, unnest(range(1024)) AS bucket
        FROM (SELECT DISTINCT port FROM parsed), sketch_hashes
    )
    LEFT JOIN cells USING (port, sketch_row, bucket)
    GROUP BY port, sketch_row
)
SELECT port, sketch_row, counters, n_in_range,
    median(squares) OVER (PARTITION BY port) / pow(n_in_range, 2) AS f2_estimate
FROM sketch_rows
