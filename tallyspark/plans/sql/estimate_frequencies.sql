-- The sketched frequency for each lookup.
WITH frequencies AS (
    SELECT item, sum(n) AS freq
    FROM (SELECT item, 1 AS n FROM stream_items UNION ALL SELECT item, 0 FROM item_lookups)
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
),
estimates AS (
    SELECT item, freq, median(sign * counter) AS est_freq
    FROM coordinates
    JOIN sketch USING (sketch_row, bucket)
    GROUP BY item, freq
)
SELECT lookup_id, item, est_freq
FROM item_lookups
LEFT JOIN estimates USING (item)
