-- A least-squares line through log frequency and log rank, per feed.
WITH points AS (
    SELECT port, ln(count(*)) AS y,
        ln(row_number() OVER (PARTITION BY port ORDER BY count(*) DESC)) AS x
    FROM stream_items
    WHERE item IS NOT NULL
    GROUP BY port, item
)
SELECT port, count(*) AS n_distinct,
    CASE WHEN min(y) < max(y) THEN -regr_slope(y, x) END AS exponent,
    CASE WHEN min(y) < max(y) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM points
GROUP BY port
