-- The 100 commonest words and their share of all occurrences.
WITH words AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM documents
),
counts AS (
    SELECT word, count(*) AS n
    FROM words
    GROUP BY word
)
SELECT word, (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS place, n,
    n / sum(n) OVER () AS share
FROM counts
QUALIFY place <= 100
