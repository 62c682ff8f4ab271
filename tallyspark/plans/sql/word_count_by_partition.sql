-- Occurrences of each word, which partitioning must not change.
WITH words AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM corpus_lines
)
SELECT word, count(*) AS n
FROM words
GROUP BY word
