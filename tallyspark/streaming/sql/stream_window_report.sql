-- Volume, skew and leading item per feed and minute.
WITH frequencies AS (
    SELECT port, date_trunc('minute', batch_time) AS window_start, item, count(*) AS freq
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
    GROUP BY port, window_start, item
)
SELECT port, window_start,
    sum(freq)::BIGINT AS n_in_range,
    count(item) AS n_distinct,
    sum(freq * freq) / sum(freq) ** 2 AS f2,
    first(item ORDER BY freq DESC, item) AS top_item,
    max(freq) AS top_freq
FROM frequencies
GROUP BY port, window_start
