-- The frequency of each item in the interval.
SELECT item, count(*) AS freq
FROM stream_items
WHERE item BETWEEN 1 AND 1000000000
GROUP BY item
