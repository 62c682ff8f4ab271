-- Bucket and sign of each item in each sketch row.
WITH items AS (
    SELECT DISTINCT item
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
),
coordinates AS (
    SELECT *, ((a * x + b) % 2147483647 % 1024)::INTEGER AS bucket,
        (1 - 2 * ((s3 * x * x * x + s2 * x * x + s1 * x + s0) % 2147483647 % 2))::INTEGER AS sign
    FROM (SELECT *, (item::HUGEINT % 2147483647 + 2147483647) % 2147483647 AS x FROM items),
        sketch_hashes
)
SELECT item, sketch_row, bucket, sign
FROM coordinates
