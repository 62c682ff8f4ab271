"""Find the triangles of an undirected graph by intersecting degree-ordered adjacency lists.

Vertices are ranked by degree, then id, and each edge is stored only at its lower-ranked endpoint.
A hub therefore stores almost none of its edges, and for m rows no list grows beyond sqrt(2m). Each
triangle is found exactly once, as a common neighbor of its two lowest-ranked vertices.
See Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer" (2011).

``keys`` are small, non-null columns that split the rows into separate graphs, such as datasets or
trials of an estimator. They are part of every shuffle key along with the vertex, so all graphs are
processed together and none has to fit in a single task.
"""

import functools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import skew
from tallyspark.workspace import ensure_checkpoint_dir, estimate_num_partitions

# Vertices up to this degree have short lists under any ordering, so they are ranked by id alone.
# This keeps most vertices out of the degree table.
LOW_DEGREE = 32
# In larger graphs, the degree threshold is raised so that at most this many vertices exceed it. It
# is then a millionth of the endpoint count, which is below sqrt(2m) up to half a trillion edges.
MAX_RANKED_VERTICES = 1_000_000

# Scanning a list up to this length is faster than building the hash set of array_intersect.
SHORT_LIST = 100

# Size limits for hash tables, which are estimated from row and value counts.
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_TASK_BYTES = 128 * 2**20
BYTES_PER_ROW = 64
BYTES_PER_VALUE = 8

# Each extra bucket replicates most long lists again, while an extra pass only rereads them.
MIN_BUCKETS = 4
MAX_PASSES = 16

TRIANGLES_PER_TASK = 500_000
# A task that processes whole graphs both builds and joins their adjacency lists.
WHOLE_GRAPH_ROWS_PER_TASK = 500_000

EdgeGroup = Callable[[Column, Column], Column]


class Graph(NamedTuple):
    """Distinct edges (u, v) and triangles (u, v, w), with vertices in rank order."""

    edges: DataFrame
    triangles: DataFrame


def build_graph(
    rows: DataFrame,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    edge_group: EdgeGroup | None = None,
    small_graphs: bool = False,
) -> Graph:
    """Return the edges and triangles of ``rows``, which has integer endpoints ``u`` and ``v``.

    ``rows`` is read up to three times. Null endpoints and self-loops are dropped, and duplicate or
    reversed edges count once. Each column in ``carry`` must have one fixed-width value per edge;
    each triangle gets an array of the values of its three edges.

    ``edge_group`` computes a group from an edge's endpoints and must be symmetric. The search is
    then limited to triangles within a group. Unlike a key, it leaves every vertex with a single
    degree and adjacency list.

    Set ``small_graphs`` only if ``keys`` split the rows into graphs that each fit in one task.
    Vertices are then ranked by id, and one shuffle is enough because the join is partition-local.
    """
    if small_graphs:
        if not keys or carry or edge_group:
            raise ValueError(
                "small_graphs needs keys, and takes neither carry nor edge_group"
            )
        adjacency = neighbors_by_graph(rows, keys)
        u_df, v_df = explode_neighbors(adjacency), adjacency.hint("shuffle_hash")
        return Graph(
            edges=adjacency.select(*keys, "u", F.explode("neighbors").alias("v")),
            triangles=close_triangles(u_df, v_df, ["bucket", "v", *keys], keys),
        )

    ensure_checkpoint_dir(rows.sparkSession)
    size = Observation()
    # A checkpoint preserves its input's attribute IDs. Redefining the key columns assigns new IDs,
    # without which Spark can fail to analyze a join of the results with ``rows``.
    adjacency = (
        forward_neighbors(rows, keys, carry, edge_group)
        .withColumns({key: F.col(key) for key in keys})
        .observe(
            size,
            F.zeroifnull(F.sum(estimate_adjacency_bytes(1 + len(carry)))).alias(
                "bytes"
            ),
        )
        .checkpoint()
    )

    if size.get["bytes"] <= MAX_BROADCAST_BYTES:
        passes, join_keys = [(explode_neighbors(adjacency), F.broadcast(adjacency))], [
            "v",
            *keys,
        ]
    else:
        n_buckets, n_passes = plan_buckets_and_passes(
            rows.sparkSession, size.get["bytes"]
        )
        u_df, v_df = copartition_adjacency_lists(adjacency, keys, n_buckets, n_passes)
        strategy = choose_join_strategy(size.get["bytes"], n_buckets * n_passes)
        # The passes run in parallel, and Spark reuses the shuffle of ``u_df`` across them.
        route, join_keys = F.col("route"), ["bucket", "v", *keys]
        filters = [
            route.between(n * n_buckets, (n + 1) * n_buckets - 1)
            for n in range(n_passes)
        ]
        passes = [
            (u_df.filter(cond), v_df.filter(cond).hint(strategy)) for cond in filters
        ]
    triangle_dfs = [
        close_triangles(*sides, join_keys, keys, carry, edge_group) for sides in passes
    ]
    return Graph(
        edges=adjacency.select(*keys, "u", F.explode("neighbors").alias("v")),
        triangles=functools.reduce(DataFrame.union, triangle_dfs),
    )


def repartition_by_first_vertex(
    triangles: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition materialized ``triangles`` into bounded partitions, clustered by ``u``.

    Triangles are produced in a few large tasks, where aggregating by edge would need a hash table
    that grows with the graph. Triangles with the same first vertex share most edges, so clustering
    them makes partial aggregation effective.
    """
    n_tasks = max(
        triangles.sparkSession.sparkContext.defaultParallelism,
        math.ceil(triangles.count() / TRIANGLES_PER_TASK),
    )
    return triangles.repartition(n_tasks, *keys, "u").sortWithinPartitions(*keys, "u")


def estimate_adjacency_bytes(n_arrays: int) -> Column:
    """Estimate the hash table bytes for a row of ``n_arrays`` arrays as long as ``neighbors``."""
    return F.size("neighbors") * (BYTES_PER_VALUE * n_arrays) + BYTES_PER_ROW


def plan_buckets_and_passes(spark: SparkSession, n_bytes: int) -> tuple[int, int]:
    """Return the bucket count and passes per bucket for ``n_bytes`` of adjacency lists.

    There is one task per bucket and pass: enough to use all cores and fit each task's lists in
    memory. Passes are added before buckets to keep the shuffle proportional to the input size.
    """
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / MAX_TASK_BYTES)
    )
    n_buckets = max(MIN_BUCKETS, math.ceil(n_tasks / MAX_PASSES))
    n_buckets = min(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return n_buckets, min(math.ceil(n_tasks / n_buckets), MAX_PASSES)


def n_salts(n_rows: Column, n_buckets: int) -> Column:
    """Return the number of salts for a vertex with ``n_rows`` rows, capped at ``n_buckets``."""
    return F.least(F.floor(n_rows / skew.ROWS_PER_SALT) + 1, F.lit(n_buckets))


def choose_join_strategy(n_bytes: int, n_tasks: int) -> str:
    """Choose the hint for joining ``n_bytes`` of adjacency lists to the far larger exploded side.

    A hash join streams the exploded side without sorting, but each task's lists must fit in memory.
    """
    return "shuffle_hash" if n_bytes <= n_tasks * MAX_TASK_BYTES else "merge"


def explode_neighbors(adjacency: DataFrame) -> DataFrame:
    """Explode each list into a row per neighbor ``v`` except the last, with its ``position``."""
    all_but_last = F.slice("neighbors", 1, F.size("neighbors") - 1)
    return adjacency.select("*", F.posexplode(all_but_last).alias("position", "v"))


def close_triangles(
    u_df: DataFrame,
    v_df: DataFrame,
    join_keys: Sequence[str],
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    edge_group: EdgeGroup | None = None,
) -> DataFrame:
    """Join each neighbor in ``u_df`` to its list in ``v_df``; emit a triangle per common neighbor.

    In ``join_keys``, the vertex column of ``v_df`` is referred to as ``v``.
    """
    array_cols = ("neighbors", *carry)
    # A neighbor can only close triangles with higher-ranked neighbors, so it needs just the suffix
    # of the list, which is empty for the last neighbor.
    position, slice_length = F.col("position"), F.size("neighbors")
    if edge_group:
        # The list is sorted by group first, so end the slice at the group boundary.
        reverse_pos = F.array_position(F.reverse("groups"), F.col("groups")[position])
        slice_length -= position + reverse_pos.cast("int")
    u_df = u_df.select(
        *join_keys,
        "u",
        *[F.col(name)[position].alias(name) for name in carry],
        *[
            F.slice(name, position + 2, slice_length).alias(f"u_{name}")
            for name in array_cols
        ],
    )
    v_df = v_df.withColumnRenamed("u", "v").select(
        *join_keys, *[F.col(name).alias(f"v_{name}") for name in array_cols]
    )
    joined = u_df.join(v_df, list(join_keys))

    w = F.col("w")
    is_long_list = F.size("v_neighbors") > SHORT_LIST
    common_neighbors = F.array_intersect("v_neighbors", "u_neighbors")
    is_triangle = is_long_list | F.array_contains("v_neighbors", w)
    if edge_group:
        is_triangle = (
            edge_group(F.col("v"), w) == edge_group(F.col("u"), F.col("v"))
        ) & is_triangle
    triangles = joined.withColumn(
        "w",
        F.explode(
            F.when(is_long_list, common_neighbors).otherwise(F.col("u_neighbors"))
        ),
    ).filter(is_triangle)
    for name in carry:
        w_edge_values = [
            F.element_at(
                f"{side}_{name}", F.array_position(f"{side}_neighbors", w).cast("int")
            )
            for side in ("u", "v")
        ]
        triangles = triangles.withColumn(name, F.array(name, *w_edge_values))
    return triangles.select(*keys, "u", "v", "w", *carry)


def copartition_adjacency_lists(
    adjacency: DataFrame, keys: Sequence[str], n_buckets: int, n_passes: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Shuffle the output of ``forward_neighbors`` to colocate each list with its neighbors' lists.

    Returns both join sides, partitioned by ``bucket``. The first has a row per neighbor ``v``
    except the last, with its ``position``. The second has each list in every bucket assigned to
    its own vertex.

    A list is shuffled once per bucket that contains any of its neighbors, sliced from the first
    such neighbor, and is only exploded into a row per edge after the shuffle. Each bucket has
    ``n_passes`` routes, and matching rows have the same ``route``. A hub is salted across several
    routes, and the lists that reference it are distributed among them.
    """
    n_routes = n_buckets * n_passes

    def get_route(vertex: Column, salt: Column) -> Column:
        return ((F.pmod(F.xxhash64(vertex, *keys), n_routes) + salt) % n_routes).cast(
            "int"
        )

    def get_salt(n_rows: Column) -> Column:
        salt = F.pmod(F.xxhash64("u"), n_salts(n_rows, n_routes))
        return salt.cast("byte" if n_routes <= 2**7 else "int")

    def get_bucket(route: Column) -> Column:
        return route % n_buckets

    def get_neighbor_bucket(salt: Column, position: Column) -> Column:
        return get_bucket(get_route(F.col("neighbors")[position], salt))

    array_cols = adjacency.drop(*keys, "u", "n_rows", "neighbor_rows").columns
    # Shuffle salts instead of routes: they are 0 except for hubs, so they compress very well.
    salts = F.transform(F.slice("neighbor_rows", 1, F.size("neighbors") - 1), get_salt)
    start = F.array_position("buckets", F.col("bucket")).cast("int")
    reverse_pos = F.array_position(F.reverse("buckets"), F.col("bucket")).cast("int")
    # Partitioning by id lets Spark join on the bucket plus other keys without another shuffle.
    probe_side = (
        adjacency.withColumn("salts", salts)
        .withColumn("buckets", F.transform("salts", get_neighbor_bucket))
        .withColumn("bucket", F.explode(F.array_distinct("buckets")))
        .select(
            *keys,
            "u",
            "bucket",
            F.slice("salts", start, F.size("salts") + 2 - start - reverse_pos).alias(
                "salts"
            ),
            *[F.slice(name, start, F.size(name)).alias(name) for name in array_cols],
        )
        .repartitionById(n_buckets, "bucket")
        .select("*", F.posexplode("salts").alias("position", "salt"))
        .withColumn("v", F.col("neighbors")[F.col("position")])
        .withColumn("route", get_route(F.col("v"), F.col("salt")))
        .filter(get_bucket(F.col("route")) == F.col("bucket"))
    )
    max_salt = n_salts(F.col("n_rows"), n_routes) - 1
    build_side = (
        adjacency.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
        .withColumn("route", get_route(F.col("u"), F.col("salt")))
        .select(
            *keys, "u", "route", get_bucket(F.col("route")).alias("bucket"), *array_cols
        )
        .repartitionById(n_buckets, "bucket")
    )
    return probe_side, build_side


def forward_neighbors(
    rows: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    edge_group: EdgeGroup | None = None,
) -> DataFrame:
    """Return each vertex ``u`` with its higher-ranked ``neighbors``, in rank order.

    ``n_rows`` is the degree used for ranking, including duplicates, or 0 for low-degree vertices.
    The neighbors' degrees (``neighbor_rows``) and the columns in ``carry`` become arrays parallel
    to ``neighbors``. ``edge_group`` adds a parallel ``groups`` array, the primary sort key.
    """
    u, v = F.col("u"), F.col("v")
    edges = rows.filter(u != v).select(*keys, u.cast("long"), v.cast("long"), *carry)
    # Key degrees by hash to keep the table small and fast to join. A collision only makes two
    # vertices share a degree, and the triangles are the same under any ranking.
    endpoint_hashes = [F.xxhash64(endpoint, *keys) for endpoint in ("u", "v")]
    stats = Observation()
    is_ranked = F.col("n_rows") > LOW_DEGREE
    is_hub = F.col("n_rows") > skew.ROWS_PER_SALT
    degrees = (
        edges.select(F.explode(F.array(*endpoint_hashes)).alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("n_rows"))
        .observe(
            stats,
            F.count_if(is_ranked).alias("n_vertices"),
            F.count_if(is_hub).alias("n_hubs"),
            F.zeroifnull(F.sum(F.when(is_ranked, F.col("n_rows")))).alias("n_ends"),
            F.zeroifnull(F.sum("n_rows")).alias("n_all_ends"),
        )
        .filter(is_ranked)
        .checkpoint()
    )
    if stats.get["n_vertices"] > MAX_RANKED_VERTICES:
        degrees = degrees.filter(
            F.col("n_rows") > stats.get["n_ends"] // MAX_RANKED_VERTICES
        )

    def with_degree(df: DataFrame, vertex_col: str, degree_col: str) -> DataFrame:
        df = df.withColumn("hash", F.xxhash64(vertex_col, *keys))
        df = df.join(
            F.broadcast(degrees.withColumnRenamed("n_rows", degree_col)), "hash", "left"
        )
        return df.drop("hash").fillna(0, [degree_col])

    u_degree = F.col("u_rows")
    v_degree = F.col("v_rows")
    u_is_lower = (u_degree < v_degree) | ((u_degree == v_degree) & (u < v))
    # The ids are already non-null. fillna marks them non-nullable in the schema, which removes the
    # null checks from every list scan.
    oriented = (
        with_degree(with_degree(edges, "u", "u_rows"), "v", "v_rows")
        .fillna(0, ["u", "v"])
        .select(
            *keys,
            F.when(u_is_lower, u).otherwise(v).alias("u"),
            F.when(u_is_lower, v).otherwise(u).alias("neighbors"),
            F.least(u_degree, v_degree).alias("n_rows"),
            *carry,
        )
    )
    if stats.get["n_hubs"] > 1:
        # Only an edge between two hubs can have enough duplicates to overload a task.
        oriented = oriented.filter(~is_hub).union(oriented.filter(is_hub).distinct())
    # The collect_set aggregation sorts all rows in a task, so bound the partition size first. The
    # degrees are already broadcast, so look them up again instead of shuffling them with each edge.
    n_tasks = estimate_num_partitions(rows.sparkSession, stats.get["n_all_ends"] // 2)
    oriented = oriented.drop("n_rows").repartition(n_tasks, "u", *keys)

    fields, arrays = ["neighbor_rows", "neighbors", *carry], [
        "neighbors",
        "neighbor_rows",
        *carry,
    ]
    if edge_group:
        groups = edge_group(u, F.col("neighbors")).alias("groups")
        fields, arrays = [groups, *fields], [*arrays, "groups"]
    adjacency = (
        with_degree(oriented, "neighbors", "neighbor_rows")
        .groupBy("u", *keys)
        .agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("ends"))
    )
    return with_degree(adjacency, "u", "u_rows").select(
        *keys, "u", u_degree.alias("n_rows"), *[f"ends.{name}" for name in arrays]
    )


def neighbors_by_graph(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each vertex ``u`` with its higher-id ``neighbors``, each graph in one ``bucket``.

    The result is partitioned by ``bucket``, so joining on that column needs no further shuffle.
    """
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / WHOLE_GRAPH_ROWS_PER_TASK),
    )
    u = F.col("u").cast("long")
    v = F.col("v").cast("long")
    # The endpoints have no nulls. Marking them non-nullable lets both join sides reuse one shuffle.
    return (
        rows.filter(u != v)
        .select(*keys, F.least(u, v).alias("u"), F.greatest(u, v).alias("v"))
        .fillna(0, ["u", "v"])
        .withColumn("bucket", F.pmod(F.hash(*keys), F.lit(n_tasks)))
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket", *keys, "u")
        .agg(F.sort_array(F.collect_set("v")).alias("neighbors"))
    )


def count_triangles(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys`` and the distinct counts ``n_edges`` and ``triangles`` per non-empty graph.

    Without ``keys`` there is always exactly one row.
    """
    graph = build_graph(rows, keys)
    # Compute both counts in one aggregation: edges are the rows where ``w`` is null.
    return (
        graph.triangles.unionByName(graph.edges, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("w").isNull()).alias("n_edges"),
            F.count("w").alias("triangles"),
        )
    )
