-- The largest item.
SELECT max(item) AS max_item
FROM stream_items
