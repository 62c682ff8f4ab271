-- Every cell of the sketch of the items in the interval.
WITH frequencies AS (
    SELECT item, count(*) AS freq
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
    GROUP BY item
),
coordinates AS (
    SELECT *, ((a * x + b) % 2147483647 % 1024)::INTEGER AS bucket,
        (1 - 2 * ((s3 * x * x * x + s2 * x * x + s1 * x + s0) % 2147483647 % 2))::INTEGER AS sign
    FROM (SELECT *, (item::HUGEINT % 2147483647 + 2147483647) % 2147483647 AS x FROM frequencies),
        sketch_hashes
),
sketch AS (
    SELECT sketch_row, bucket, sum(sign * freq)::BIGINT AS counter
    FROM coordinates
    GROUP BY sketch_row, bucket
)
SELECT sketch_row, bucket, coalesce(counter, 0) AS counter
FROM (SELECT sketch_row, unnest(range(1024))::INTEGER AS bucket FROM sketch_hashes)
LEFT JOIN sketch USING (sketch_row, bucket)
