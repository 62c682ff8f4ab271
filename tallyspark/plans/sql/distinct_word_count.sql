-- The size of the vocabulary.
WITH words AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM documents
)
SELECT count(DISTINCT word) AS n_words
FROM words
