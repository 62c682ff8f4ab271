-- Distinct words and occurrences per word length.
WITH words AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM corpus_lines
)
SELECT length(word)::INTEGER AS word_len, count(DISTINCT word) AS n_words, count(*) AS n_occurrences
FROM words
GROUP BY word_len
