-- The mean length of the distinct words.
WITH words AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM documents
)
SELECT avg(length(word)) AS avg_word_len
FROM (SELECT DISTINCT word FROM words)
