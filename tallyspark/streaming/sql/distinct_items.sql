-- Every item once.
SELECT DISTINCT item
FROM stream_items
WHERE item IS NOT NULL
