-- Length, distinct items and largest item of each feed.
WITH parsed AS (
    SELECT record_id, port, batch_time,
        CASE WHEN regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*')
            THEN try_cast(line AS BIGINT)
        END AS item
    FROM stream_lines
)
SELECT port, count(item) AS n_items, count(*) - count(item) AS n_rejected,
    count(DISTINCT item) AS n_distinct, max(item) AS max_item
FROM parsed
GROUP BY port
