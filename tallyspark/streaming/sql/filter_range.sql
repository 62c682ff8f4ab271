-- The rows whose item is in the interval.
SELECT record_id, port, item
FROM stream_items
WHERE item BETWEEN 1 AND 1000000000
