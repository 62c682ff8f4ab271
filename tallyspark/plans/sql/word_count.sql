-- Occurrences of each word.
WITH words AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM documents
)
SELECT word, count(*) AS n
FROM words
GROUP BY word
