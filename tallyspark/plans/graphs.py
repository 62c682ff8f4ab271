"""Clean, profile, color and partition a graph for triangle counting.

Every job reads ``graph_edges`` (u, v) from ``data_dir``: an undirected edge list that may contain
duplicate edges in either direction, self-loops and null endpoints.

    python -m tallyspark.plans.graphs color_triple_edges DATA_DIR OUTPUT --colors 8
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.coloring import (
    COLOR_HASHES,
    COLOR_PRIME,
    affine_hash_color,
    random_edge_group,
)
from tallyspark.workspace import ensure_checkpoint_dir

MAX_HUBS = 100_000
BLOCK_SIZE = 50_000

# An adjacency list this long takes 400 MB, and its task holds several copies. Rows max out at 2 GB.
MAX_DEGREE = 50_000_000


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges with non-null endpoints as ``n_edges``, including duplicates and self-loops."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    return edges.filter(F.col("u").isNotNull() & F.col("v").isNotNull()).agg(
        F.count("*").alias("n_edges")
    )


def simple_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated edges as ``u < v``, dropping self-loops and rows with a null endpoint."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    return (
        edges.filter(F.col("u") != F.col("v"))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )


def load_bidirectional_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with ``u != v`` in both directions, as ``vertex`` and ``neighbor``."""
    u, v = F.col("u"), F.col("v")
    return (
        spark.read.parquet(f"{data_dir}/graph_edges.parquet")
        .filter(u != v)
        .withColumn("vertex", F.explode(F.array(u, v)))
        .select(
            "vertex", F.when(F.col("vertex") == u, v).otherwise(u).alias("neighbor")
        )
    )


def find_hubs(ends: DataFrame, threshold: int) -> DataFrame:
    """Return each ``vertex`` whose row count ``n_rows`` (with duplicates) exceeds ``threshold``.

    Only the ``MAX_HUBS`` largest are returned, so that the result can be broadcast. Any vertex
    dropped by this limit accounts for less than ``1 / MAX_HUBS`` of the rows.
    """
    return (
        ends.groupBy("vertex")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > threshold)
        .orderBy(F.desc("n_rows"), "vertex")
        .limit(MAX_HUBS)
    )


def collect_neighbor_blocks(
    ends: DataFrame, hubs: DataFrame, block_size: int
) -> DataFrame:
    salt = F.pmod(F.xxhash64("neighbor"), F.ceil(F.col("n_rows") / block_size))
    return (
        ends.join(F.broadcast(hubs), "vertex", "left")
        .groupBy("vertex", F.zeroifnull(salt).cast("int").alias("block"))
        .agg(F.sort_array(F.collect_set("neighbor")).alias("neighbors"))
    )


def adjacency(
    spark: SparkSession, data_dir: str, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Return each ``vertex`` with its ``degree`` and all its ``neighbors`` in ascending order.

    Neighbors are collected and deduplicated in bounded blocks, so a hub's final aggregation only
    merges those blocks. Adjacency lists are never truncated and must each fit in one output row.
    Hub degrees are therefore checked first, and a ``ValueError`` is raised before any list is built
    if a vertex has more than ``max_degree`` distinct neighbors. Use ``adjacency_blocks`` for such
    graphs. The triangle jobs do not need full adjacency lists.
    """
    ensure_checkpoint_dir(spark)
    edges = load_bidirectional_edges(spark, data_dir)
    observation = Observation()
    hubs = find_hubs(edges, min(BLOCK_SIZE, max_degree))
    hubs = hubs.observe(
        observation, F.zeroifnull(F.max("n_rows")).alias("largest")
    ).checkpoint()
    if observation.get["largest"] > max_degree:
        # Duplicate edges can inflate the row counts, so deduplicate and recheck before failing.
        candidates = F.broadcast(hubs.filter(F.col("n_rows") > max_degree))
        distinct_edges = edges.join(candidates, "vertex", "left_semi").distinct()
        if hub := find_hubs(distinct_edges, max_degree).first():
            raise ValueError(
                f"vertex {hub.vertex} has {hub.n_rows} neighbors, more than the {max_degree} that "
                "one row may hold; use adjacency_blocks, or raise max_degree"
            )
    return (
        collect_neighbor_blocks(edges, hubs, BLOCK_SIZE)
        .groupBy("vertex")
        .agg(
            F.sum(F.size("neighbors")).alias("degree"),
            F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"),
        )
    )


def adjacency_blocks(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return up to roughly ``block_size`` sorted ``neighbors`` per ``vertex`` and ``block``.

    Most vertices have only block 0. A hub's neighbors are hash-partitioned across as many blocks
    as needed, with each neighbor in exactly one block.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, got {block_size}")
    edges = load_bidirectional_edges(spark, data_dir)
    return collect_neighbor_blocks(edges, find_hubs(edges, block_size), block_size)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ``degree``, count the vertices with exactly and at least that many neighbors."""
    histogram = (
        simple_graph(spark, data_dir)
        .select(F.explode(F.array("u", "v")).alias("vertex"))
        .groupBy("vertex")
        .agg(F.count("*").alias("degree"))
        .groupBy("degree")
        .agg(F.count("*").alias("n_vertices"))
    )
    # An unpartitioned window is safe: a graph of m edges has at most 2 * sqrt(m) distinct degrees.
    degree_window = Window.orderBy(F.desc("degree"))
    return histogram.withColumn("n_at_least", F.sum("n_vertices").over(degree_window))


def color_vertices(
    spark: SparkSession,
    data_dir: str,
    colors: int = 4,
    coefficients: tuple[int, int] = COLOR_HASHES[0],
) -> DataFrame:
    """Assign a ``color`` to each ``vertex`` of edges with non-null endpoints, even self-loops."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    return (
        edges.filter(F.col("u").isNotNull() & F.col("v").isNotNull())
        .select(F.explode(F.array("u", "v")).alias("vertex"))
        .distinct()
        .withColumn("color", affine_hash_color(F.col("vertex"), colors, coefficients))
    )


def monochrome_edges(
    spark: SparkSession,
    data_dir: str,
    colors: int = 4,
    coefficients: tuple[int, int] = COLOR_HASHES[0],
) -> DataFrame:
    """Return the raw edges whose endpoints share a ``color``, about ``1 / colors`` of the input."""
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    u_color = affine_hash_color(F.col("u"), colors, coefficients)
    v_color = affine_hash_color(F.col("v"), colors, coefficients)
    return edges.filter(u_color == v_color).select(u_color.alias("color"), "u", "v")


def partition_edges(
    spark: SparkSession, data_dir: str, groups: int = 4, seed: int = 0
) -> DataFrame:
    """Return deduplicated edges as ``u < v``, each with an independent random ``edge_group``."""
    return simple_graph(spark, data_dir).withColumn(
        "edge_group", random_edge_group(F.col("u"), F.col("v"), groups, seed)
    )


def color_triple_edges(
    spark: SparkSession,
    data_dir: str,
    colors: int = 4,
    coefficients: tuple[int, int] = COLOR_HASHES[0],
) -> DataFrame:
    """Replicate each edge to every color triple ``c1 <= c2 <= c3`` that its triangles can have.

    Edges with a null endpoint are dropped. The third vertex can have any color, so the replication
    factor is ``colors``. All three edges of a triangle appear under its color triple, so each
    triple's subgraph can be processed independently.
    """
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet")
    u_color = affine_hash_color(F.col("u"), colors, coefficients)
    v_color = affine_hash_color(F.col("v"), colors, coefficients)
    return (
        edges.filter(F.col("u").isNotNull() & F.col("v").isNotNull())
        .withColumns(
            {"low": F.least(u_color, v_color), "high": F.greatest(u_color, v_color)}
        )
        .withColumn("third", F.explode(F.sequence(F.lit(0), F.lit(colors - 1))))
        .select(
            F.least("low", "third").alias("c1"),
            F.greatest("low", F.least("high", "third")).alias("c2"),
            F.greatest("high", "third").alias("c3"),
            "u",
            "v",
        )
    )


def color_load_profile(
    spark: SparkSession,
    data_dir: str,
    color_counts: Sequence[int] = (2, 4, 8, 16),
    coefficients: tuple[int, int] = COLOR_HASHES[0],
) -> DataFrame:
    """Compute subgraph sizes for each number of ``colors`` without materializing the subgraphs.

    ``kept_edges`` and ``max_color_edges`` describe the monochromatic subgraphs used for estimates.
    ``n_triples`` and ``max_triple_edges`` describe the color-triple subgraphs for exact counts.
    """
    if min(color_counts) < 1:
        raise ValueError(f"color counts must be at least 1, got {color_counts}")
    colors_col = F.explode(F.lit(sorted(set(color_counts)))).alias("colors")
    u_color = affine_hash_color(F.col("u"), COLOR_PRIME, coefficients) % F.col("colors")
    v_color = affine_hash_color(F.col("v"), COLOR_PRIME, coefficients) % F.col("colors")
    # Pre-aggregate edges by color pair so that only the counts are replicated to the triples.
    triple_counts = (
        simple_graph(spark, data_dir)
        .select("u", "v", colors_col)
        .groupBy("colors", u_color.alias("u_color"), v_color.alias("v_color"))
        .agg(F.count("*").alias("n_edges"))
        .withColumn("third", F.explode(F.sequence(F.lit(0), F.col("colors") - 1)))
        .groupBy(
            "colors",
            F.sort_array(F.array("u_color", "v_color", "third")).alias("triple"),
        )
        .agg(F.sum("n_edges").alias("n_edges"))
    )
    # The triple (c, c, c) contains exactly the edges whose endpoints both have color c.
    monochrome_count = F.when(
        F.col("triple")[0] == F.col("triple")[2], F.col("n_edges")
    )
    return (
        triple_counts.unionByName(
            spark.range(1).select(colors_col), allowMissingColumns=True
        )
        .groupBy("colors")
        .agg(
            F.sum(monochrome_count).alias("kept_edges"),
            F.max(monochrome_count).alias("max_color_edges"),
            F.count("triple").alias("n_triples"),
            F.max("n_edges").alias("max_triple_edges"),
        )
        .fillna(0)
    )


JOBS = (
    edge_count,
    simple_graph,
    adjacency,
    adjacency_blocks,
    degree_distribution,
    color_vertices,
    monochrome_edges,
    partition_edges,
    color_triple_edges,
    color_load_profile,
)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Clean, describe, color or split a graph.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds graph_edges.parquet")
    parser.add_argument("output", help="new folder for the result")
    for option in ("--colors", "--groups", "--seed", "--block-size", "--max-degree"):
        parser.add_argument(option, type=int)
    parser.add_argument("--coefficients", type=int, nargs=2, metavar=("A", "B"))
    parser.add_argument("--color-counts", type=int, nargs="+")
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
