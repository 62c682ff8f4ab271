-- Occurrences of each word per file and in all files.
WITH words AS (
    SELECT file_name, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM corpus_lines
)
SELECT file_name, word, count(*) AS n, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n_total
FROM words
GROUP BY file_name, word
