"""Estimate triangle counts by sampling the graph, and measure the estimation error.

Two estimators partition the graph C ways, count the triangles in each subgraph and scale by C^2:

- By vertex color. Only monochromatic edges, whose endpoints share a color, are sampled (1 in C).
  See Pagh and Tsourakakis, "Colorful triangle counting and a MapReduce implementation" (2012).
- By edge group. Every edge is assigned to one of C groups, which makes adjacency lists C times
  shorter. This only saves work on dense graphs, but has lower variance when triangles are
  concentrated on a few edges.

Every job reads ``graph_edges`` (u, v) from ``data_dir`` and is deterministic for a given seed. If
the row count is small enough, a basic estimate needs a single shuffle and persists nothing.

    python -m tallyspark.plans.triangle_estimates triangles_by_color DATA_DIR OUTPUT --colors 8
"""

import argparse
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.coloring import (
    COLOR_HASHES,
    affine_hash_color,
    random_color,
    random_edge_group,
)
from tallyspark.operators.graph_store import load_graph
from tallyspark.operators.triangle_cells import count_in_cells, can_count_in_cells
from tallyspark.operators.triangles import build_graph, count_triangles
from tallyspark.workspace import ensure_checkpoint_dir

ROUNDS_PER_PASS = 4
# With at least this many colors, checkpointing the sampled edges is cheaper than two full scans.
SPARSE_COLORS = 32

NEIGHBORS_PER_BLOCK = 50_000
FAILURE_PROBABILITY = 1e-9


def triangles_by_color(
    spark: SparkSession,
    data_dir: str,
    colors: int = 4,
    coefficients: tuple[int, int] = COLOR_HASHES[0],
) -> DataFrame:
    """Return every ``color`` with its ``n_edges`` and ``triangles``, and the total ``estimate``."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    sampled_edges = edges.withColumn(
        "color", affine_hash_color(F.col("u"), colors, coefficients)
    ).filter(F.col("color") == affine_hash_color(F.col("v"), colors, coefficients))
    return (
        spark.range(colors)
        .select(F.col("id").cast("int").alias("color"))
        .join(count_triangles(sampled_edges, ["color"]), "color", "left")
        .fillna(0)
        .withColumn(
            "estimate", F.sum("triangles").over(Window.partitionBy()) * colors**2
        )
    )


def triangles_by_edge_group(
    spark: SparkSession, data_dir: str, groups: int = 4, seed: int = 0
) -> DataFrame:
    """Return every ``edge_group`` with ``n_edges``, ``triangles`` and the total ``estimate``."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    grouped_edges = edges.withColumn(
        "edge_group", random_edge_group(edges.u, edges.v, groups, seed)
    )
    return (
        spark.range(groups)
        .select(F.col("id").cast("int").alias("edge_group"))
        .join(count_triangles(grouped_edges, ["edge_group"]), "edge_group", "left")
        .fillna(0)
        .withColumn(
            "estimate", F.sum("triangles").over(Window.partitionBy()) * groups**2
        )
    )


def approx_triangles_node_colors(
    spark: SparkSession, data_dir: str, colors: int = 4, seed: int = 0
) -> DataFrame:
    """Return one unbiased ``estimate`` from a random coloring; exact with a single color."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    color = random_color(F.col("u"), colors, seed)
    sampled_edges = edges.filter(color == random_color(F.col("v"), colors, seed))
    # A color class has about 1/colors^2 of the rows, or up to 1/colors if it contains a hub vertex.
    if can_count_in_cells(rows_per_color := edges.count() // colors):
        counts = count_in_cells(
            sampled_edges.withColumn("part", color), colors, rows_per_color
        )
        return counts.agg(
            (F.zeroifnull(F.sum("triangles")) * colors**2).alias("estimate")
        )
    return build_graph(sampled_edges).triangles.agg(
        (F.count("*") * colors**2).alias("estimate")
    )


def approx_triangles_edge_partitions(
    spark: SparkSession, data_dir: str, groups: int = 4, seed: int = 0
) -> DataFrame:
    """Return one unbiased ``estimate`` from random edge groups; exact with a single group."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    grouped_edges = edges.withColumn(
        "part", random_edge_group(edges.u, edges.v, groups, seed)
    )
    if can_count_in_cells(rows_per_group := edges.count() // groups):
        counts = count_in_cells(grouped_edges, groups, rows_per_group)
        return counts.agg(
            (F.zeroifnull(F.sum("triangles")) * groups**2).alias("estimate")
        )
    graph = build_graph(
        edges, edge_group=lambda u, v: random_edge_group(u, v, groups, seed)
    )
    return graph.triangles.agg((F.count("*") * groups**2).alias("estimate"))


def triangle_estimate_with_error(
    spark: SparkSession, data_dir: str, colors: int = 4, seed: int = 0
) -> DataFrame:
    """Return one coloring's ``estimate`` with its ``std_error``, estimated from the same sample.

    Triangles are sampled independently unless they share an edge. With T triangles and P ordered
    pairs that share an edge, the variance is T (C^2 - 1) + P (C - 1). Such a pair has four
    vertices and is sampled with probability 1/C^3, so the sample estimates P as well as T.
    """
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    sampled_edges = edges.filter(
        random_color(F.col("u"), colors, seed) == random_color(F.col("v"), colors, seed)
    )
    support = F.col("support")
    n_triangles = (F.zeroifnull(F.sum(support)) / 3).cast("long") * colors**2
    n_pairs = F.zeroifnull(F.sum(support * (support - 1.0))) * float(colors) ** 3
    variance = n_triangles * (colors**2 - 1.0) + n_pairs * (colors - 1)
    return (
        build_graph(sampled_edges)
        .triangles.select(
            F.stack(F.lit(3), "u", "v", "u", "w", "v", "w").alias("a", "b")
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("support"))
        .agg(n_triangles.alias("estimate"), F.sqrt(variance).alias("std_error"))
    )


def median_triangle_estimate(
    spark: SparkSession,
    data_dir: str,
    colors: int = 4,
    hashes: Sequence[tuple[int, int]] = COLOR_HASHES,
) -> DataFrame:
    """Return one ``run`` per hash, with its ``estimate`` and the running ``median_estimate``.

    All runs share one pass over the edges. A run without triangles counts as 0, and the median of
    an even number of runs is the mean of the middle two, rounded down.
    """
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    sample_conditions = [
        affine_hash_color(F.col("u"), colors, coefficients)
        == affine_hash_color(F.col("v"), colors, coefficients)
        for coefficients in hashes
    ]
    exploded_runs = F.posexplode(F.array(*sample_conditions)).alias("part", "kept")
    sampled_edges = edges.select("u", "v", exploded_runs).filter(F.col("kept"))
    # Use the full row count, since caller-supplied coefficients may sample any fraction of the rows.
    if can_count_in_cells(n_rows := edges.count()):
        counts = count_in_cells(sampled_edges, len(hashes), n_rows)
    else:
        counts = count_triangles(sampled_edges, ["part"])
    running_median = F.percentile("estimate", 0.5).over(Window.orderBy("run"))
    return (
        spark.range(len(hashes), numPartitions=1)
        .toDF("part")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy((F.col("part") + 1).cast("int").alias("run"))
        .agg((F.zeroifnull(F.sum("triangles")) * colors**2).alias("estimate"))
        .withColumn("median_estimate", F.floor(running_median))
    )


def triangle_accuracy_sweep(
    spark: SparkSession,
    data_dir: str,
    color_counts: Sequence[int] = (1, 2, 4, 8),
    repetitions: int = 5,
    seed: int = 0,
    graph_dir: str | None = None,
) -> DataFrame:
    """Compare both estimators with the exact count, for each number of ``colors``.

    The coloring estimate is a median over ``repetitions``; a single color needs only one run.
    Errors are relative to the exact count. That count already enumerates every triangle, so each
    setting just counts the triangles it would have sampled. The whole sweep costs one exact run,
    which can reuse the adjacency lists persisted in ``graph_dir``.
    """
    if repetitions < 1:
        raise ValueError(f"repetitions must be at least 1, got {repetitions}")
    color_counts = sorted(set(color_counts))

    u = F.col("u")
    v = F.col("v")
    w = F.col("w")
    run = F.col("run")
    estimate_structs = []
    for n_colors in color_counts:
        u_color, v_color, w_color = (
            random_color(vertex, n_colors, seed, run) for vertex in (u, v, w)
        )
        uv, uw, vw = (
            random_edge_group(a, b, n_colors, seed) for a, b in ((u, v), (u, w), (v, w))
        )
        n_same_color = F.count_if((u_color == v_color) & (u_color == w_color))
        n_same_group = F.count_if((run == 1) & (uv == uw) & (uv == vw))
        estimate_structs.append(
            F.struct(
                F.lit(n_colors), n_same_color * n_colors**2, n_same_group * n_colors**2
            )
        )
    estimates = (
        load_graph(spark, data_dir, graph_dir)
        .triangles.withColumn(
            "run", F.explode(F.sequence(F.lit(1), F.lit(repetitions)))
        )
        .groupBy("run")
        .agg(
            F.count("*").alias("triangles"),
            F.array(*estimate_structs).alias("settings"),
        )
        .select(
            "triangles", F.inline("settings").alias("colors", "by_color", "by_group")
        )
        .groupBy("colors", "triangles")
        .agg(
            F.floor(F.median("by_color")).alias("node_color_estimate"),
            F.sum("by_group").alias("edge_group_estimate"),
        )
    )

    colors = F.col("colors")
    triangles = F.col("triangles")
    color_estimate = F.col("node_color_estimate")
    group_estimate = F.col("edge_group_estimate")
    return (
        spark.range(1)
        .select(F.explode(F.lit(color_counts)).alias("colors"))
        .join(estimates, "colors", "left")
        .fillna(0)
        .select(
            "colors",
            F.when(colors == 1, 1).otherwise(repetitions).alias("repetitions"),
            triangles,
            color_estimate,
            group_estimate,
            F.try_divide(color_estimate - triangles, triangles).alias(
                "node_color_error"
            ),
            F.try_divide(group_estimate - triangles, triangles).alias(
                "edge_group_error"
            ),
        )
    )


def adaptive_triangle_estimate(
    spark: SparkSession,
    data_dir: str,
    max_colors: int = 1024,
    min_triangles: int = 1000,
    coefficients: tuple[int, int] = COLOR_HASHES[0],
) -> DataFrame:
    """Halve ``colors`` until at least ``min_triangles`` are sampled, and return one row per round.

    Each round reports ``kept_edges``, ``kept_triangles`` and ``estimate``. The last round, flagged
    ``is_final``, is the first to reach ``min_triangles``, or the exact count if none does.

    Halving only merges color classes, so each round's sample is a superset of the earlier ones. One
    pass over the edges therefore computes ``ROUNDS_PER_PASS`` rounds.
    """
    if max_colors < 1 or max_colors.bit_count() != 1:
        raise ValueError(f"max_colors must be a power of two, got {max_colors}")
    ensure_checkpoint_dir(spark)
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    schedule = [max_colors >> halvings for halvings in range(max_colors.bit_length())]
    u_color, v_color, w_color = (
        affine_hash_color(F.col(c), max_colors, coefficients) for c in "uvw"
    )
    colors = F.col("colors")
    # Two colors are equal modulo a power of two if and only if it divides their XOR.
    edge_diff_bits = u_color.bitwiseXOR(v_color)
    triangle_diff_bits = edge_diff_bits.bitwiseOR(u_color.bitwiseXOR(w_color))

    rounds = None
    for start in range(0, len(schedule), ROUNDS_PER_PASS):
        color_counts = schedule[start : start + ROUNDS_PER_PASS]
        exploded_colors = F.explode(F.lit(color_counts)).alias("colors")
        sampled_edges = edges.filter(edge_diff_bits % color_counts[-1] == 0).select(
            "u", "v"
        )
        if color_counts[-1] >= SPARSE_COLORS:
            sampled_edges = sampled_edges.checkpoint()
        sampled_graph = build_graph(sampled_edges)
        # Edge rows have a null third vertex. A placeholder row keeps empty rounds in the result.
        round_counts = (
            sampled_graph.triangles.unionByName(
                sampled_graph.edges, allowMissingColumns=True
            )
            .select("w", F.coalesce(triangle_diff_bits, edge_diff_bits).alias("bits"))
            .select("*", exploded_colors)
            .filter(F.col("bits") % colors == 0)
            .unionByName(
                spark.range(1).select(exploded_colors), allowMissingColumns=True
            )
            .groupBy("colors")
            .agg(
                (F.count("bits") - F.count("w")).alias("kept_edges"),
                F.count("w").alias("kept_triangles"),
            )
            .checkpoint()
        )
        rounds = round_counts if rounds is None else rounds.unionByName(round_counts)
        qualifying_rounds = round_counts.filter(
            (F.col("kept_triangles") >= min_triangles) | (colors == 1)
        )
        if final_round := qualifying_rounds.orderBy(colors.desc()).first():
            break
    return rounds.filter(colors >= final_round.colors).withColumns(
        {
            "estimate": F.col("kept_triangles") * colors * colors,
            "is_final": colors == final_round.colors,
        }
    )


def approx_average_clustering(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate the average clustering coefficient of the ``n_vertices`` with degree 2 or more.

    This equals the probability that two random neighbors of a random such vertex are adjacent. The
    job samples enough wedges that the error of ``est_clustering`` exceeds ``tolerance`` with
    probability at most 1e-9. The sample size is independent of the graph, whose edges are scanned
    but never shuffled. See Schank and Wagner, "Approximating clustering coefficient and
    transitivity" (2005).
    """
    # The minimum tolerance caps the broadcast sample at 1.2 million wedges.
    if not 0.003 <= tolerance < 1:
        raise ValueError(
            "tolerance must be in [0.003, 1); vertex_clustering gives exact values"
        )
    # Hoeffding's inequality gives the sample size.
    n_wedges = math.ceil(math.log(2 / FAILURE_PROBABILITY) / (2 * tolerance**2))
    ensure_checkpoint_dir(spark)

    u, v = F.col("u"), F.col("v")
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet").filter(u != v)
    bidirectional_edges = edges.withColumn("vertex", F.explode(F.array(u, v))).select(
        "vertex", F.when(F.col("vertex") == u, v).otherwise(u).alias("neighbor")
    )
    centers = (
        bidirectional_edges.groupBy("vertex")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("neighbor") < F.max("neighbor")).alias("has_two"),
        )
        .filter(F.col("has_two"))
        .checkpoint()
    )
    n_vertices = centers.count()
    n_centers = max(min(n_vertices, n_wedges), 1)
    draws_per_center = math.ceil(n_wedges / n_centers)
    # Sample the vertices with the lowest hashes. Prefilter to sort only about twice that many.
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vertex"), 2**53) / 2**53
    sampled_centers = (
        centers.filter(sample_key * n_vertices < 2 * n_wedges)
        .orderBy(sample_key, "vertex")
        .limit(n_centers)
    )

    # Index each center's neighbors across blocks to avoid collecting a hub's neighbors in one row.
    block = F.pmod(
        F.xxhash64("neighbor"), F.ceil(F.col("n_rows") / NEIGHBORS_PER_BLOCK)
    )
    blocks = (
        bidirectional_edges.join(F.broadcast(sampled_centers), "vertex")
        .groupBy("vertex", block.alias("block"))
        .agg(F.sort_array(F.collect_set("neighbor")).alias("neighbors"))
        .withColumn("size", F.size("neighbors"))
        .checkpoint()
    )
    vertex_window = Window.partitionBy("vertex")
    offsets = blocks.select(
        "vertex",
        "block",
        (F.sum("size").over(vertex_window.orderBy("block")) - F.col("size")).alias(
            "offset"
        ),
        F.sum("size").over(vertex_window).alias("degree"),
    )

    # Each draw picks two distinct neighbor indices and looks them up in the blocks containing them.
    degree = F.col("degree")
    position = F.col("pick") - F.col("offset")
    first_index = F.pmod(F.xxhash64(F.lit(seed), "vertex", "draw", F.lit(1)), degree)
    step = F.pmod(F.xxhash64(F.lit(seed), "vertex", "draw", F.lit(2)), degree - 1) + 1
    wedges = (
        blocks.join(offsets, ["vertex", "block"])
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws_per_center))))
        .withColumn(
            "pick", F.explode(F.array(first_index, (first_index + step) % degree))
        )
        .filter(position.between(0, F.col("size") - 1))
        .withColumn("neighbor", F.col("neighbors")[position.cast("int")])
        .groupBy("vertex", "draw")
        .agg(F.min("neighbor").alias("u"), F.max("neighbor").alias("v"))
        .groupBy("u", "v")
        .agg(F.count("*").alias("n_draws"))
    )
    closed_fraction = F.zeroifnull(F.sum("n_draws")) / (n_centers * draws_per_center)
    return (
        edges.select(F.least(u, v).alias("u"), F.greatest(u, v).alias("v"))
        .join(F.broadcast(wedges), ["u", "v"])
        .distinct()
        .agg(
            F.lit(n_vertices).cast("long").alias("n_vertices"),
            F.when(F.lit(n_vertices > 0), closed_fraction).alias("est_clustering"),
        )
    )


JOBS = (
    triangles_by_color,
    triangles_by_edge_group,
    approx_triangles_node_colors,
    approx_triangles_edge_partitions,
    triangle_estimate_with_error,
    median_triangle_estimate,
    triangle_accuracy_sweep,
    adaptive_triangle_estimate,
    approx_average_clustering,
)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Estimate triangles.", argument_default=argparse.SUPPRESS
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds graph_edges.parquet")
    parser.add_argument("output", help="new folder for the result")
    for option in (
        "colors",
        "groups",
        "repetitions",
        "seed",
        "max-colors",
        "min-triangles",
    ):
        parser.add_argument(f"--{option}", type=int)
    parser.add_argument("--coefficients", type=int, nargs=2, metavar=("A", "B"))
    parser.add_argument("--hash", dest="hashes", type=int, nargs=2, action="append")
    parser.add_argument("--color-counts", type=int, nargs="+")
    parser.add_argument("--tolerance", type=float)
    parser.add_argument(
        "--graph-dir", help="folder in which jobs share the neighbor lists"
    )
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output)
    spark.read.parquet(output).show()


if __name__ == "__main__":
    main()
