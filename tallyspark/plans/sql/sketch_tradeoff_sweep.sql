-- Accuracy of the sketch for every depth and four widths.
WITH frequencies AS (
    SELECT item, count(*) AS freq
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
    GROUP BY item
),
widths AS (
    SELECT unnest([64, 256, 1024, 4096]) AS sketch_width
),
depths AS (
    SELECT (row_number() OVER (ORDER BY sketch_row))::INTEGER AS sketch_depth,
        sketch_row AS last_row
    FROM sketch_hashes
),
coordinates AS (
    SELECT *, ((a * x + b) % 2147483647 % sketch_width)::INTEGER AS bucket,
        (1 - 2 * ((s3 * x * x * x + s2 * x * x + s1 * x + s0) % 2147483647 % 2))::INTEGER AS sign
    FROM (SELECT *, (item::HUGEINT % 2147483647 + 2147483647) % 2147483647 AS x FROM frequencies),
        sketch_hashes, widths
),
sketches AS (
    SELECT sketch_depth, sketch_width, sketch_row, bucket, sum(sign * freq)::BIGINT AS counter
    FROM coordinates
    JOIN depths ON sketch_row <= last_row
    GROUP BY sketch_depth, sketch_width, sketch_row, bucket
),
errors AS (
    SELECT sketch_depth, sketch_width, abs(freq - median(sign * counter)) / freq AS rel_err
    FROM coordinates
    JOIN sketches USING (sketch_width, sketch_row, bucket)
    WHERE item IN (SELECT item FROM frequencies ORDER BY freq DESC, item LIMIT 20)
    GROUP BY sketch_depth, sketch_width, item, freq
),
row_squares AS (
    SELECT sketch_depth, sketch_width, sum(counter ** 2) AS squares
    FROM sketches
    GROUP BY sketch_depth, sketch_width, sketch_row
)
SELECT sketch_depth, sketch_width, avg(rel_err) AS avg_rel_err,
    (SELECT sum(freq ** 2) / sum(freq) ** 2 FROM frequencies) AS f2,
    median(squares) / (SELECT sum(freq) ** 2 FROM frequencies) AS f2_estimate
FROM (SELECT sketch_depth, sketch_width FROM depths, widths)
LEFT JOIN errors USING (sketch_depth, sketch_width)
LEFT JOIN row_squares USING (sketch_depth, sketch_width)
GROUP BY sketch_depth, sketch_width
