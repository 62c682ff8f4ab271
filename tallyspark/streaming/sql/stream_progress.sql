-- Running statistics after every one-second batch.
WITH items AS (
    SELECT batch_time, item, item BETWEEN 1 AND 1000000000 AS in_range,
        row_number() OVER (PARTITION BY item ORDER BY batch_time) = 1 AS is_new
    FROM stream_items
    WHERE item IS NOT NULL
)
SELECT batch_time,
    (sum(count(*)) OVER so_far)::BIGINT AS n_items,
    (sum(count(*) FILTER (is_new)) OVER so_far)::BIGINT AS n_distinct,
    (sum(count(*) FILTER (in_range)) OVER so_far)::BIGINT AS n_in_range,
    (sum(count(*) FILTER (is_new AND in_range)) OVER so_far)::BIGINT AS n_distinct_in_range,
    max(max(item)) OVER so_far AS max_item
FROM items
GROUP BY batch_time
WINDOW so_far AS (ORDER BY batch_time)
