-- The number of items.
SELECT count(item) AS n_items
FROM stream_items
