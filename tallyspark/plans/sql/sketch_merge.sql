-- The non-zero cells of each feed's sketch, built in one piece.
WITH frequencies AS (
    SELECT port, item, count(*) AS freq
    FROM stream_items
    WHERE item IS NOT NULL
    GROUP BY port, item
),
coordinates AS (
    SELECT *, ((a * x + b) % 2147483647 % 1024)::INTEGER AS bucket,
        (1 - 2 * ((s3 * x * x * x + s2 * x * x + s1 * x + s0) % 2147483647 % 2))::INTEGER AS sign
    FROM (SELECT *, (item::HUGEINT % 2147483647 + 2147483647) % 2147483647 AS x FROM frequencies),
        sketch_hashes
),
sketch AS (
    SELECT port, sketch_row, bucket, sum(sign * freq)::BIGINT AS counter
    FROM coordinates
    GROUP BY port, sketch_row, bucket
)
SELECT *
FROM sketch
WHERE counter <> 0
