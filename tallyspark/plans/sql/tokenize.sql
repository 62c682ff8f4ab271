-- Every word of every document, with its position.
WITH split AS (
    SELECT doc_id, regexp_split_to_array(text, '\r\n|[ \r\n]') AS words
    FROM corpus_lines
)
SELECT doc_id, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
FROM split
