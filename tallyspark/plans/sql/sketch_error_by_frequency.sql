-- The sketch's errors per power of ten of the true frequency.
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
),
estimates AS (
    SELECT item, freq, median(sign * counter) AS est_freq
    FROM coordinates
    JOIN sketch USING (sketch_row, bucket)
    GROUP BY item, freq
)
SELECT (10 ** floor(log10(freq)))::BIGINT AS band, count(*) AS n_distinct,
    avg(abs(freq - est_freq)) AS avg_abs_err, max(abs(freq - est_freq)) AS max_abs_err,
    avg(abs(freq - est_freq) / freq) AS avg_rel_err
FROM estimates
GROUP BY band
