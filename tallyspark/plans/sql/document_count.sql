-- The number of documents.
SELECT count(*) AS n_docs
FROM corpus_lines
