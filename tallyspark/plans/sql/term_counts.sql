-- Occurrences of each word within each document.
WITH words AS (
    SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM corpus_lines
)
SELECT doc_id, word, count(*) AS n
FROM words
GROUP BY doc_id, word
