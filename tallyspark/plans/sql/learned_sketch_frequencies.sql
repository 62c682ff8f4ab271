-- Later frequencies, exact for the earlier heavy items and sketched for the rest.
WITH heavy AS (
    SELECT item
    FROM stream_items
    WHERE item IS NOT NULL AND batch_time < TIMESTAMPTZ '2025-03-04 10:30:00+00'
    GROUP BY item
    ORDER BY count(*) DESC, item
    LIMIT 100
),
later AS (
    SELECT item, item IN (SELECT item FROM heavy) AS predicted_heavy, count(*) AS freq
    FROM stream_items
    WHERE item IS NOT NULL AND batch_time >= TIMESTAMPTZ '2025-03-04 10:30:00+00'
    GROUP BY item
),
light AS (
    SELECT item, freq FROM later WHERE NOT predicted_heavy
),
coordinates AS (
    SELECT *, ((a * x + b) % 2147483647 % 1024)::INTEGER AS bucket,
        (1 - 2 * ((s3 * x * x * x + s2 * x * x + s1 * x + s0) % 2147483647 % 2))::INTEGER AS sign
    FROM (SELECT *, (item::HUGEINT % 2147483647 + 2147483647) % 2147483647 AS x FROM light),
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
SELECT item, predicted_heavy, freq, coalesce(est_freq, freq) AS est_freq
FROM later
LEFT JOIN estimates USING (item, freq)
