-- The 1000 most frequent items in the interval.
WITH frequencies AS (
    SELECT item, count(*) AS freq
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
    GROUP BY item
)
SELECT item, (row_number() OVER (ORDER BY freq DESC, item))::INTEGER AS place, freq
FROM frequencies
QUALIFY place <= 1000
