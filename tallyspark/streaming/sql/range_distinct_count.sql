-- The number of different items in the interval.
SELECT count(DISTINCT item) AS n_distinct
FROM stream_items
WHERE item BETWEEN 1 AND 1000000000
