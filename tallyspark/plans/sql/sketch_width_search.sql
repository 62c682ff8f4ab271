-- Widths doubled until the top items' mean relative error is at most 1%.
WITH frequencies AS (
    SELECT item, count(*) AS freq
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
    GROUP BY item
),
widths AS (
    SELECT (1 << unnest(range(4, 17)))::INTEGER AS sketch_width
),
coordinates AS (
    SELECT *, ((a * x + b) % 2147483647 % sketch_width)::INTEGER AS bucket,
        (1 - 2 * ((s3 * x * x * x + s2 * x * x + s1 * x + s0) % 2147483647 % 2))::INTEGER AS sign
    FROM (SELECT *, (item::HUGEINT % 2147483647 + 2147483647) % 2147483647 AS x FROM frequencies),
        sketch_hashes, widths
),
sketch AS (
    SELECT sketch_width, sketch_row, bucket, sum(sign * freq)::BIGINT AS counter
    FROM coordinates
    GROUP BY sketch_width, sketch_row, bucket
),
estimates AS (
    SELECT sketch_width, freq, median(sign * counter) AS est_freq
    FROM coordinates
    JOIN sketch USING (sketch_width, sketch_row, bucket)
    WHERE item IN (SELECT item FROM frequencies ORDER BY freq DESC, item LIMIT 20)
    GROUP BY sketch_width, item, freq
),
errors AS (
    SELECT sketch_width, avg(abs(freq - est_freq) / freq) AS avg_rel_err,
        avg_rel_err <= 0.01 AS meets_target
    FROM estimates
    GROUP BY sketch_width
)
SELECT *
FROM errors
WHERE sketch_width <= (SELECT coalesce(min(sketch_width), 65536) FROM errors WHERE meets_target)
