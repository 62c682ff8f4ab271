-- Size and triangles of the graph of parts that share an order.
WITH edges AS (
    SELECT DISTINCT a.l_partkey AS u, b.l_partkey AS v
    FROM lineitem a
    JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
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
