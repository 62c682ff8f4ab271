-- The whole batches that are kept until each threshold is reached.
WITH items AS (
    SELECT batch_time, item, rank() OVER (ORDER BY batch_time) - 1 AS items_before
    FROM stream_items
    WHERE item IS NOT NULL
)
SELECT threshold, count(DISTINCT batch_time) AS n_batches, max(batch_time) AS last_batch_time,
    count(item) AS n_items, count(DISTINCT item) AS n_distinct, max(item) AS max_item,
    n_items >= threshold AS reached
FROM (SELECT unnest([4500, 10000000])::BIGINT AS threshold)
LEFT JOIN items ON items_before < threshold
GROUP BY threshold
