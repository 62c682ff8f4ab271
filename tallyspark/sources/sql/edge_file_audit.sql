-- Every line of each edge file, accounted for.
WITH fields AS (
    SELECT dataset, line_id,
        regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*,[ \t]*[+-]?[0-9]+[ \t]*') AS well_formed,
        try_cast(split_part(line, ',', 1) AS BIGINT) AS u,
        try_cast(split_part(line, ',', 2) AS BIGINT) AS v
    FROM edge_lines
),
parsed AS (
    SELECT *, u IS NOT NULL AND v IS NOT NULL AND well_formed AS valid FROM fields
)
SELECT dataset, count(*) AS n_lines,
    count(*) FILTER (NOT valid) AS n_rejected,
    count(*) FILTER (valid AND u = v) AS n_loops,
    count(DISTINCT (least(u, v), greatest(u, v))) FILTER (valid AND u <> v) AS n_distinct_edges,
    n_lines - n_rejected - n_loops - n_distinct_edges AS n_repeats,
    min(line_id) FILTER (NOT valid) AS first_rejected_id,
    bool_and(valid) AS loadable
FROM parsed
GROUP BY dataset
