-- Items per feed and one-second batch.
SELECT port, batch_time, count(*) AS n_items
FROM stream_items
WHERE item IS NOT NULL
GROUP BY port, batch_time
