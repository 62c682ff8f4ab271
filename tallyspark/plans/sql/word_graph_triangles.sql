-- Size and triangles of the graph of neighboring words.
WITH split AS (
    SELECT regexp_extract_all(text, '[^ \r\n]+') AS words FROM corpus_lines
),
edges AS (
    SELECT DISTINCT least(word, next_word) AS u, greatest(word, next_word) AS v
    FROM (SELECT unnest(words) AS word, unnest(words[2:]) AS next_word FROM split)
    WHERE word <> next_word
),
found AS (
    SELECT a.u, a.v, b.v AS w
    FROM edges a
    JOIN edges b ON b.u = a.v
    JOIN edges c ON c.u = a.u AND c.v = b.v
)
SELECT
    (SELECT count(*) FROM (SELECT u FROM edges UNION SELECT v FROM edges)) AS n_vertices,
    (SELECT count(*) FROM edges) AS n_edges,
    (SELECT count(*) FROM found) AS triangles
