-- Occurrences of each word, and the documents that hold it.
WITH words AS (
    SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM corpus_lines
)
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM words
GROUP BY word
