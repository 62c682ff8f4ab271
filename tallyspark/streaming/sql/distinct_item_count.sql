-- The number of different items.
SELECT count(DISTINCT item) AS n_distinct
FROM stream_items
