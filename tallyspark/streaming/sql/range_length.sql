-- The number of items in the interval.
SELECT count(*) AS n_in_range
FROM stream_items
WHERE item BETWEEN 1 AND 1000000000
