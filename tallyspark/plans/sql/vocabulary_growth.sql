-- The vocabulary after each daily delivery.
WITH words AS (
    SELECT load_date, unnest(regexp_split_to_array(text, '\r\n|[ \r\n]')) AS word
    FROM corpus_lines
),
vocabulary AS (
    SELECT word, min(load_date) AS first_date FROM words GROUP BY word
),
days AS (
    SELECT load_date, count(*) AS n_docs FROM corpus_lines GROUP BY load_date
)
SELECT load_date, n_docs, count(word) FILTER (first_date = load_date) AS n_new_words,
    count(word) AS n_words, avg(length(word)) AS avg_word_len
FROM days
LEFT JOIN vocabulary ON first_date <= load_date
GROUP BY load_date, n_docs
