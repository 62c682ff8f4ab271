-- Volume, skew and leading item of each interval.
WITH frequencies AS (
    SELECT item, count(*) AS freq FROM stream_items GROUP BY item
)
SELECT range_id,
    coalesce(sum(freq), 0)::BIGINT AS n_in_range,
    count(item) AS n_distinct,
    sum(freq * freq) / sum(freq) ** 2 AS f2,
    first(item ORDER BY freq DESC, item) AS top_item,
    max(freq) AS top_freq
FROM item_ranges
LEFT JOIN frequencies ON item BETWEEN left_end AND right_end
GROUP BY range_id
