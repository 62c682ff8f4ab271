"""Exact triangle counts: in total, by color, per vertex, per edge and in derived graphs.

A triangle is a set of three pairwise adjacent vertices. Edge direction, duplicate edges, self-loops
and rows with a null endpoint do not affect the counts. Unless noted otherwise, each job reads
``graph_edges`` (u, v) from ``data_dir``. Jobs with the same ``graph_dir`` share one persisted,
bucketed table of adjacency lists, built by the first job to run.

    python -m tallyspark.plans.triangle_counts vertex_clustering DATA_DIR OUTPUT
"""

import argparse
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.coloring import COLOR_HASHES, affine_hash_color
from tallyspark.functions.parsing import WORD_SEPARATOR, parse_edge
from tallyspark.operators.graph_store import load_graph
from tallyspark.operators.overlap_products import (
    LOOSE_BETWEEN,
    LOOSE_FROM_PART,
    SHARED_ORDER,
    compute_block_count,
    count_triangles_by_matmul,
)
from tallyspark.operators.skew import salted_join
from tallyspark.operators.triangles import build_graph, count_triangles
from tallyspark.workspace import (
    ensure_checkpoint_dir,
    new_work_dir_path,
    sized_tasks,
    estimate_num_partitions,
)

# Bit width of the hashes used as word ids, and the most hash-colliding words to broadcast.
WORD_HASH_BITS = 62
MAX_BROADCAST_WORDS = 1_000

# Approximate basket size for pair generation. An order with more rows is treated as large.
PARTS_PER_BLOCK = 200

# Number of matrix multiplication operations that cost as much as enumerating one triangle. The
# number of cells is the cube of the block count, so the block count is capped.
PRODUCTS_PER_TRIANGLE = 1_000
MAX_MATRIX_BLOCKS = 64


def triangle_count(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Return one row with the graph's exact number of ``triangles``."""
    return load_graph(spark, data_dir, graph_dir).triangles.agg(
        F.count("*").alias("triangles")
    )


def list_triangles(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Return every triangle once, as ``u < v < w``."""
    return load_graph(spark, data_dir, graph_dir).triangles.select(
        F.least("u", "v", "w").alias("u"),
        F.greatest(F.least("u", "v"), F.least(F.greatest("u", "v"), "w")).alias("v"),
        F.greatest("u", "v", "w").alias("w"),
    )


def triangles_by_group(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("load_date",)
) -> DataFrame:
    """Return ``n_edges`` and ``triangles`` grouped by ``keys``, by default the load date.

    The columns in ``keys`` must not contain nulls.
    """
    return count_triangles(spark.read.parquet(f"{data_dir}/graph_edges.parquet"), keys)


def triangles_by_color_triple(
    spark: SparkSession,
    data_dir: str,
    colors: int = 4,
    coefficients: tuple[int, int] = COLOR_HASHES[0],
    graph_dir: str | None = None,
) -> DataFrame:
    """Count the ``triangles`` per sorted triple ``c1 <= c2 <= c3`` of their vertices' colors.

    The counts match those of the color-triple subgraphs. Coloring the triangles instead of the
    edges avoids replicating every edge ``colors`` times.
    """
    vertex_colors = [
        affine_hash_color(F.col(col_name), colors, coefficients).alias(col_name)
        for col_name in "uvw"
    ]
    triple = F.sort_array(F.array("u", "v", "w"))
    return (
        load_graph(spark, data_dir, graph_dir)
        .triangles.groupBy(*vertex_colors)
        .agg(F.count("*").alias("triangles"))
        .groupBy(triple[0].alias("c1"), triple[1].alias("c2"), triple[2].alias("c3"))
        .agg(F.sum("triangles").alias("triangles"))
    )


def exact_triangles_by_colors(
    spark: SparkSession,
    data_dir: str,
    colors: int = 4,
    coefficients: tuple[int, int] = COLOR_HASHES[0],
    graph_dir: str | None = None,
) -> DataFrame:
    """Sum ``triangles`` over all color triples. The total is exact for any coloring."""
    return triangles_by_color_triple(
        spark, data_dir, colors, coefficients, graph_dir
    ).agg(F.zeroifnull(F.sum("triangles")).alias("triangles"))


def vertex_clustering(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Return each ``vertex`` with its ``degree``, ``triangles`` and ``clustering``.

    The local clustering coefficient is the fraction of a vertex's neighbor pairs that are
    adjacent, or null if it has fewer than two neighbors.
    """
    graph = load_graph(spark, data_dir, graph_dir)
    edge_endpoints = graph.edges.withColumn("vertex", F.explode(F.array("u", "v")))
    triangle_vertices = graph.triangles.withColumn(
        "vertex", F.explode(F.array("u", "v", "w"))
    )
    n_neighbor_pairs = F.col("degree") / 2 * (F.col("degree") - 1)
    return (
        edge_endpoints.unionByName(triangle_vertices, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            F.count_if(F.col("w").isNull()).alias("degree"),
            F.count("w").alias("triangles"),
        )
        .withColumn("clustering", F.try_divide("triangles", n_neighbor_pairs))
    )


def edge_support(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Return every edge ``u < v`` with the number of ``triangles`` containing it, or 0 if none."""
    graph = load_graph(spark, data_dir, graph_dir)
    edges = graph.edges.toDF("a", "b").withColumn("triangles", F.lit(0))
    triangle_edges = graph.triangles.select(
        F.stack(F.lit(3), "u", "v", "u", "w", "v", "w").alias("a", "b"),
        F.lit(1).alias("triangles"),
    )
    return (
        edges.unionByName(triangle_edges)
        .groupBy(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        .agg(F.sum("triangles").alias("triangles"))
    )


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitivity (fraction of closed wedges) of each dataset in ``edge_lines``.

    A wedge is a pair of edges that share a vertex, and ``transitivity`` is 3 * ``triangles`` /
    ``wedges``, or null if there are no wedges. Malformed lines are skipped.
    """
    lines = spark.read.parquet(f"{data_dir}/edge_lines.parquet")
    # Malformed lines parse to nulls, so a dataset with no valid edges still appears in the result.
    pairs = (
        lines.select("dataset", parse_edge(F.col("line")))
        .select(
            "dataset", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        )
        .distinct()
    )
    pairs_dir = new_work_dir_path(spark, "graph_transitivity")
    pairs.write.parquet(pairs_dir)
    pairs = spark.read.schema(pairs.schema).parquet(pairs_dir)

    endpoints = F.explode_outer(F.when(F.col("u") < F.col("v"), F.array("u", "v")))
    degree = F.col("degree")
    graph_stats = (
        pairs.select("dataset", endpoints.alias("vertex"))
        .groupBy("dataset", "vertex")
        .agg(F.count("vertex").alias("degree"))
        .groupBy("dataset")
        .agg(
            F.count("vertex").alias("n_vertices"),
            (F.sum(degree) / 2).cast("long").alias("n_edges"),
            (F.sum(degree.cast("decimal(19,0)") * (degree - 1)) / 2)
            .cast("long")
            .alias("wedges"),
        )
    )
    triangle_counts = (
        build_graph(pairs, ["dataset"])
        .triangles.groupBy("dataset")
        .agg(F.count("*").alias("triangles"))
    )
    return (
        graph_stats.join(triangle_counts, "dataset", "left")
        .fillna(0, ["triangles"])
        .withColumn("transitivity", F.try_divide(3 * F.col("triangles"), "wedges"))
    )


def word_graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_vertices``, ``n_edges`` and ``triangles`` of the word adjacency graph.

    Two distinct, non-empty words share an edge if they are consecutive in a text of
    ``corpus_lines``. The most frequent words are adjacent to much of the vocabulary.
    """
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    words = F.col("words")
    tokenized = documents.filter(F.col("text").isNotNull()).select(
        F.array_remove(F.split("text", WORD_SEPARATOR), "").alias("words")
    )
    bigrams = tokenized.select(
        words,
        F.posexplode(F.slice(words, 2, F.size(words))).alias("position", "v_word"),
    ).select(words[F.col("position")].alias("u_word"), "v_word")

    # Words can be very long, so use their hashes as vertex ids to avoid shuffling word pairs.
    # With billions of words a few hashes collide; all but the first word per hash get a negative id.
    hash_range = 2**WORD_HASH_BITS
    hash_window = Window.partitionBy(F.pmod(F.xxhash64("word"), hash_range)).orderBy(
        "word"
    )
    collision_ids = (
        documents.select(F.explode(F.split("text", WORD_SEPARATOR)).alias("word"))
        .distinct()
        .withColumn("place", F.row_number().over(hash_window))
        .filter(F.col("place") > 1)
        .select("word", -1 - F.monotonically_increasing_id())
    )
    (n_words,) = tokenized.agg(F.zeroifnull(F.sum(F.size(words)))).first()
    with sized_tasks(spark, n_words):
        collision_ids = collision_ids.checkpoint()
    can_broadcast = collision_ids.count() <= MAX_BROADCAST_WORDS
    for endpoint in ("u", "v"):
        ids = collision_ids.toDF(f"{endpoint}_word", endpoint)
        bigrams = bigrams.join(
            F.broadcast(ids) if can_broadcast else ids, f"{endpoint}_word", "left"
        )
        word_hash = F.pmod(F.xxhash64(f"{endpoint}_word"), hash_range)
        bigrams = bigrams.withColumn(endpoint, F.coalesce(endpoint, word_hash))

    edges_dir = new_work_dir_path(spark, "word_graph")
    with sized_tasks(spark, n_words):
        (
            bigrams.filter(F.col("u") != F.col("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .distinct()
            .write.parquet(edges_dir)
        )
    edges = spark.read.parquet(edges_dir)
    vertices = edges.select(F.explode(F.array("u", "v")).alias("word_id"))
    n_vertices = vertices.agg(F.count_distinct("word_id")).scalar()
    return count_triangles(edges).select(
        n_vertices.alias("n_vertices"), "n_edges", "triangles"
    )


def generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Return all unordered pairs of each basket's ``parts`` as ``u`` and ``v``."""
    return baskets.select("parts", F.posexplode("parts").alias("position", "u")).select(
        "u", F.explode(F.slice("parts", 1, F.col("position"))).alias("v")
    )


def ordered_together_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_vertices``, ``n_edges`` and ``triangles`` of the part co-purchase graph.

    Two parts are adjacent if an order in ``lineitem`` contains both, so every order is a clique.
    Pairs are only enumerated for small orders. Parts that are in the same large orders are merged
    into one weighted vertex, so the cost of large orders depends only on their overlaps, not on
    their number. The result is exact for orders of any size.
    """
    ensure_checkpoint_dir(spark)
    line_items = (
        spark.read.parquet(f"{data_dir}/lineitem.parquet")
        .filter(F.col("l_partkey").isNotNull())
        .select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part"))
    )
    large_orders = (
        line_items.groupBy("order")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > PARTS_PER_BLOCK)
        .checkpoint()
    )
    clique_members = None
    if not large_orders.isEmpty():
        flagged_items = salted_join(
            line_items.distinct(), large_orders, ["order"], large_orders, "left"
        )
        flagged_items = flagged_items.checkpoint()
        clique_members = flagged_items.filter(F.col("n_rows").isNotNull()).drop(
            "n_rows"
        )
        line_items = flagged_items.filter(F.col("n_rows").isNull())

    line_items = line_items.repartition(
        estimate_num_partitions(spark, line_items.count()), "order"
    )
    baskets = line_items.groupBy("order").agg(F.collect_set("part").alias("parts"))
    baskets = baskets.filter(F.size("parts") > 1).select("parts").checkpoint()
    vertices = baskets.select(F.explode("parts").alias("part"))
    if clique_members is None:
        totals = count_triangles(generate_basket_pairs(baskets))
    else:
        # A large order may consist entirely of duplicate rows for a single part.
        order_sizes = clique_members.groupBy("order").agg(F.count("*").alias("n_rows"))
        multi_part_orders = order_sizes.filter(F.col("n_rows") > 1).select("order")
        clique_members = salted_join(
            clique_members, multi_part_orders, ["order"], large_orders, "left_semi"
        ).checkpoint()
        totals = count_with_cliques(generate_basket_pairs(baskets), clique_members)
        vertices = vertices.unionByName(clique_members.select("part"))
    n_vertices = vertices.agg(F.count_distinct("part")).scalar()
    return totals.select(n_vertices.alias("n_vertices"), "n_edges", "triangles")


def merge_equivalent_parts(clique_members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group parts that appear in exactly the same orders into equivalence classes.

    Returns two mappings: each ``part`` to its class ``twins`` (a struct of the class ``id`` and
    size ``n``), and each ``order`` to the ``twins`` classes it contains.
    """
    # Fingerprint each part's set of orders with a 128-bit hash to avoid collecting huge sets.
    order_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "order")) for seed in (0, 1)]
    parts = clique_members.groupBy("part").agg(
        F.struct(*order_hashes).alias("orders"), F.count("*")
    )
    parts = parts.toDF("part", "orders", "n_rows").checkpoint()
    classes = (
        parts.groupBy("orders")
        .agg(F.min("part").alias("part"), F.count("*").alias("n_rows"))
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("twins", F.struct("id", F.col("n_rows").alias("n")))
        .checkpoint()
    )
    part_classes = salted_join(
        parts.drop("n_rows"),
        classes.select("orders", "twins"),
        ["orders"],
        classes,
        "inner",
    )

    # Join on one representative part per class.
    order_classes = salted_join(
        clique_members, classes.select("part", "twins"), ["part"], parts, "inner"
    )
    return (
        part_classes.select("part", "twins").checkpoint(),
        order_classes.drop("part").checkpoint(),
    )


def find_overlapping_classes(order_classes: DataFrame) -> DataFrame:
    """Return the pairs ``a < b`` of classes that share an order.

    Each order's classes are hashed into blocks, and each pair of blocks forms a basket. Baskets are
    small relative to the pairs they explode into, so the partition count is fixed to stop Spark
    from coalescing them into one task.
    """
    n_partitions = int(
        order_classes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    order_sizes = order_classes.groupBy("order").agg(F.count("*").alias("n_rows"))
    n_blocks = F.ceil(F.col("n_rows") / PARTS_PER_BLOCK)
    block = F.col("block")
    other_block = F.col("other_block")
    basket_item = F.struct(
        "twins.id", "twins.n", F.signum(block - other_block).alias("side")
    )
    baskets = (
        salted_join(order_classes, order_sizes, ["order"], order_sizes, "inner")
        .withColumn("block", F.pmod(F.xxhash64("twins"), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .repartition(n_partitions, "order", "low", "high")
        .groupBy("order", "low", "high")
        .agg(F.sort_array(F.collect_list(basket_item), asc=False).alias("parts"))
    )
    # Pairs within a block come only from the basket that pairs the block with itself. Deduplicate
    # on flat columns, which are faster to compare than structs.
    class_structs = [
        F.struct(F.col(f"{x}_id").alias("id"), F.col(f"{x}_n").alias("n")) for x in "ab"
    ]
    return (
        generate_basket_pairs(baskets)
        .filter(F.col("u.side") + F.col("v.side") == 0)
        .select("u.id", "u.n", "v.id", "v.n")
        .toDF("a_id", "a_n", "b_id", "b_n")
        .distinct()
        .select(class_structs)
        .toDF("a", "b")
    )


def count_weighted_triangles(
    order_classes: DataFrame, overlaps: DataFrame, loose_links: DataFrame
) -> DataFrame:
    """Return partial counts of the part-level ``triangles`` represented by the compressed graph.

    Large orders that overlap irregularly produce about one class per part and a nearly complete
    class graph. Matrix multiplication is then much cheaper than enumerating the triangles.
    """
    a, b = F.col("a"), F.col("b")
    n_memberships, n_orders, n_classes = order_classes.agg(
        F.count("*"),
        *[
            F.approx_count_distinct(col_name, 0.02)
            for col_name in ("order", "twins.id")
        ],
    ).first()
    n_loose_links, n_loose_parts = loose_links.agg(
        F.count("*"),
        F.approx_count_distinct(F.when(F.col("kind") == LOOSE_FROM_PART, a["id"])),
    ).first()
    n_blocks = compute_block_count(n_classes, n_memberships, n_loose_links)
    n_products = (n_classes + n_loose_parts + n_blocks * n_orders) * n_classes**2
    is_dense = n_products < PRODUCTS_PER_TRIANGLE * overlaps.count() ** 1.5
    if is_dense and n_blocks <= MAX_MATRIX_BLOCKS:
        link_entries = loose_links.select(
            a["id"].alias("u"), b["id"].alias("v"), "kind", "weight"
        )
        memberships = order_classes.select(
            "order", "twins.id", F.lit(SHARED_ORDER), "twins.n"
        )
        return count_triangles_by_matmul(link_entries.union(memberships), n_blocks)

    links = loose_links.union(
        overlaps.select(a, b, F.lit(SHARED_ORDER), F.lit(0))
    ).withColumns({"u": a["id"], "v": b["id"], "n_parts": a["n"] + b["n"]})
    # Each edge carries the total part count of its endpoints, which gives the opposite vertex's size.
    kinds = F.sort_array("kind")
    weights = F.col("weight")
    n_parts = F.col("n_parts")
    total_parts = F.shiftright(n_parts[0] + n_parts[1] + n_parts[2], 1)
    opposite_sizes = [total_parts - n_parts[side] for side in range(3)]
    weighted_count = (
        F.when(
            kinds == F.lit([SHARED_ORDER] * 3),
            opposite_sizes[0] * opposite_sizes[1] * opposite_sizes[2],
        )
        .when(
            kinds == F.lit([SHARED_ORDER, SHARED_ORDER, LOOSE_BETWEEN]),
            sum(weights[side] * opposite_sizes[side] for side in range(3)),
        )
        .when(
            kinds == F.lit([SHARED_ORDER, LOOSE_FROM_PART, LOOSE_FROM_PART]),
            sum(weights[side] * weights[(side + 1) % 3] for side in range(3)),
        )
    )
    triangles = build_graph(links, carry=["kind", "weight", "n_parts"]).triangles
    return triangles.select(weighted_count.alias("triangles"))


def count_with_cliques(edges: DataFrame, clique_members: DataFrame) -> DataFrame:
    """Return ``n_edges`` and ``triangles`` of ``edges`` plus one clique per large order.

    ``clique_members`` lists the parts of those orders. An edge is "loose" if it is in no clique.
    Triangles within one or two equivalence classes are computed from the class sizes. The remaining
    triangles with a clique edge are counted as weighted triangles in a compressed graph. Its links
    connect two classes that share an order, two classes with ``weight`` loose edges between them,
    or a part and a class in which it has ``weight`` neighbors via loose edges.
    """
    part_classes, order_classes = merge_equivalent_parts(clique_members)
    overlaps = find_overlapping_classes(order_classes).checkpoint()
    a, b = F.col("a"), F.col("b")

    edges = edges.select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).distinct()
    labeled_edges = edges
    for endpoint, class_col in (("u", "u_twins"), ("v", "v_twins")):
        endpoint_counts = edges.groupBy(endpoint).agg(F.count("*").alias("n_rows"))
        labeled_edges = salted_join(
            labeled_edges,
            part_classes.toDF(endpoint, class_col),
            [endpoint],
            endpoint_counts,
            "left",
        )
    class_cols = ["u_twins", "v_twins"]
    labeled_edges = labeled_edges.select(
        "*", F.least(*class_cols).alias("a"), F.greatest(*class_cols).alias("b")
    )
    labeled_edges = labeled_edges.checkpoint()
    cross_class_edges = labeled_edges.filter(a != b)
    pair_counts = cross_class_edges.groupBy("a", "b").agg(F.count("*").alias("n_rows"))
    loose_edges = (
        salted_join(cross_class_edges, overlaps, ["a", "b"], pair_counts, "left_anti")
        .unionByName(
            labeled_edges.filter(F.col("u_twins").isNull() | F.col("v_twins").isNull())
        )
        .checkpoint()
    )

    # Assign negative ids to parts so they cannot collide with class ids.
    neighbor_counts = (
        loose_edges.select(
            F.stack(F.lit(2), "u", "v_twins", "v", "u_twins").alias("part", "b")
        )
        .filter(b.isNotNull())
        .groupBy("part", "b")
        .agg(F.count("*").alias("weight"))
    )
    vertex_struct = F.struct(
        (-1 - F.monotonically_increasing_id()).alias("id"), F.lit(0).alias("n")
    )
    part_vertices = neighbor_counts.groupBy("part").agg(F.count("*").alias("n_rows"))
    part_vertices = part_vertices.withColumn("a", vertex_struct).checkpoint()
    part_links = salted_join(
        neighbor_counts, part_vertices.drop("n_rows"), ["part"], part_vertices, "inner"
    )
    class_links = loose_edges.filter(a != b).groupBy("a", "b").count()
    loose_links = (
        class_links.select(
            "a", "b", F.lit(LOOSE_BETWEEN).alias("kind"), F.col("count").alias("weight")
        )
        .union(part_links.select("a", "b", F.lit(LOOSE_FROM_PART), "weight"))
        .checkpoint()
    )

    n = F.col("n").cast("decimal(12, 0)")
    n_pairs = a["n"] * b["n"]
    weights = F.col("weight")
    partial_counts = [
        count_triangles(loose_edges.select("u", "v")),
        part_classes.select("twins.*")
        .distinct()
        .select(n * (n - 1) / 2, n * (n - 1) * (n - 2) / 6),
        overlaps.select(n_pairs, F.shiftright(n_pairs * (a["n"] + b["n"] - 2), 1)),
        neighbor_counts.select(F.lit(0), F.shiftright(weights * (weights - 1), 1)),
        count_weighted_triangles(order_classes, overlaps, loose_links).select(
            F.lit(0), "triangles"
        ),
    ]
    return functools.reduce(DataFrame.union, partial_counts).agg(
        *[
            F.sum(col_name).cast("long").alias(col_name)
            for col_name in ("n_edges", "triangles")
        ]
    )


JOBS = (
    triangle_count,
    list_triangles,
    triangles_by_group,
    triangles_by_color_triple,
    exact_triangles_by_colors,
    vertex_clustering,
    edge_support,
    graph_transitivity,
    word_graph_triangles,
    ordered_together_triangles,
)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Count triangles exactly.", argument_default=argparse.SUPPRESS
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds the job's table")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--colors", type=int)
    parser.add_argument("--coefficients", type=int, nargs=2, metavar=("A", "B"))
    parser.add_argument("--keys", nargs="+")
    parser.add_argument(
        "--graph-dir", help="folder in which jobs share the neighbor lists"
    )
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
