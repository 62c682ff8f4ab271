-- Documents, vocabulary size and mean word length per file.
WITH words AS (
    SELECT file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM corpus_lines
),
files AS (
    SELECT file_name, count(*) AS n_docs FROM corpus_lines GROUP BY file_name
)
SELECT file_name, n_docs, count(word) AS n_words, avg(length(word)) AS avg_word_len
FROM files
LEFT JOIN (SELECT DISTINCT file_name, word FROM words) USING (file_name)
GROUP BY file_name, n_docs
