-- An item keeps a frequency from one occurrence to its next. With it, the item is off the list once
-- 20 rivals are ahead: smaller items that have reached it, or larger ones that have passed it.
WITH occurrences AS (
    SELECT port, item, batch_time, row_number() OVER own AS freq,
        lead(batch_time) OVER own AS next_time
    FROM stream_items
    WHERE item BETWEEN 1 AND 1000000000
    WINDOW own AS (PARTITION BY port, item ORDER BY batch_time)
), ranked AS (
    SELECT port, item, freq, batch_time, least(next_time, list_sort(list_concat(
        min(batch_time, 20) OVER (level ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        min(next_time, 20) OVER (level ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    ))[20]) AS until
    FROM occurrences
    WINDOW level AS (PARTITION BY port, freq ORDER BY item)
), listed AS (
    SELECT *, lag(until) OVER (PARTITION BY port, item ORDER BY freq) AS earlier_until
    FROM ranked
    WHERE until IS NULL OR batch_time < until
), stays AS (
    SELECT *, count_if(earlier_until IS DISTINCT FROM batch_time)
        OVER (PARTITION BY port, item ORDER BY freq) AS stay
    FROM listed
)
SELECT port, item, min(batch_time) AS entered_at, min(freq) AS entry_freq,
    last(until ORDER BY freq) AS left_at
FROM stays
GROUP BY port, item, stay
