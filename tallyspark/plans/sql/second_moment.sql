-- The second frequency moment of the items in the interval.
WITH frequencies AS (
    SELECT item, count(*) AS freq
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
    GROUP BY item
)
SELECT coalesce(sum(freq), 0)::BIGINT AS n_in_range,
    coalesce(sum(freq::HUGEINT * freq), 0)::DECIMAL(38, 0) AS sum_squares,
    sum(freq::HUGEINT * freq) / sum(freq) ** 2 AS f2
FROM frequencies
