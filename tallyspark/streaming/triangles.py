"""Incrementally update a graph's triangle count as new ``graph_edges`` files arrive.

Self-loops and rows with a null endpoint are ignored, and duplicate or reversed edges count once.

    python -m tallyspark.streaming.triangles stream_triangle_count DATA_DIR OUTPUT --work-dir STATE
"""

import argparse

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.coloring import random_color
from tallyspark.operators import skew
from tallyspark.operators.buckets import BucketedTable
from tallyspark.operators.triangles import (
    BYTES_PER_ROW,
    build_graph,
    choose_join_strategy,
)
from tallyspark.streaming import EDGE_SCHEMA
from tallyspark.streaming.state import claim_work_dir, open_stream
from tallyspark.workspace import ensure_checkpoint_dir, has_part_file

MAX_LISTED_VERTICES = 1_000
MAX_BROADCAST_VERTICES = 1_000_000

# The highest-degree vertices above this threshold are hubs, whose stored edges are only selected
# where needed. Both settings affect shuffle volume, never the result.
HUB_DEGREE = 1_000
MAX_HUBS = 100_000

ENDPOINT_SCHEMA = "vertex long, salt int, neighbor long, load_date date, batch_id long"


def get_edge_store(spark: SparkSession, work_dir: str) -> BucketedTable:
    """Return the table of all edges seen so far. Its bucket count is fixed on the first run.

    Each edge is stored once per endpoint, as ``vertex`` and ``neighbor``, bucketed by vertex. A
    hub's edges are spread across several buckets by ``salt``, which is 0 for all other vertices.
    """
    n_buckets = F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))).alias(
        "n_buckets"
    )
    if not has_part_file(spark, layout_dir := f"{work_dir}/layout"):
        spark.range(1, numPartitions=1).select(n_buckets).write.mode("append").parquet(
            layout_dir
        )
    (n_buckets,) = spark.read.schema("n_buckets int").parquet(layout_dir).first()
    return BucketedTable(
        f"{work_dir}/edges", ENDPOINT_SCHEMA, ("vertex", "salt"), n_buckets
    )


def store_edges(store: BucketedTable, edges: DataFrame, batch_id: int) -> None:
    both_directions = F.stack(F.lit(2), "u", "v", "v", "u").alias("vertex", "neighbor")
    endpoints = edges.select(both_directions, "load_date")
    degrees = endpoints.groupBy("vertex").agg(F.count("*").alias("n_rows"))
    hubs = skew.find_hot_keys(degrees, ["vertex"]).withColumnRenamed(
        "key_hash", "vertex_hash"
    )
    salt = F.zeroifnull(
        F.pmod(F.xxhash64("neighbor"), F.least("n_salts", F.lit(store.n_buckets)))
    )
    store.append(
        endpoints.withColumn("vertex_hash", F.xxhash64("vertex"))
        .join(F.broadcast(hubs), "vertex_hash", "left")
        .select(
            "vertex",
            salt.cast("int"),
            "neighbor",
            "load_date",
            F.lit(batch_id).cast("long"),
        )
    )


def filter_stored_by_vertices(
    store: BucketedTable, edges: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Filter the stored ``edges`` to rows whose ``vertex`` is in ``vertices``.

    The store is never shuffled. A small vertex set is pushed down to the scan, which then reads
    only matching Parquet pages. Larger sets are broadcast, and the largest are shuffled to match
    the store's buckets.
    """
    vertices = vertices.distinct().checkpoint()
    n_vertices = vertices.count()
    if n_vertices <= MAX_LISTED_VERTICES:
        return edges.filter(
            F.col("vertex").isin([row.vertex for row in vertices.collect()])
        )
    if n_vertices <= MAX_BROADCAST_VERTICES:
        return edges.join(F.broadcast(vertices), "vertex", "left_semi")
    salted = edges.filter(F.col("salt") > 0).select(*store.keys).distinct()
    join_keys = vertices.withColumn("salt", F.lit(0)).union(
        salted.join(vertices, "vertex", "semi")
    )
    strategy = choose_join_strategy(n_vertices * BYTES_PER_ROW, store.n_buckets)
    return edges.join(join_keys.hint(strategy), list(store.keys), "left_semi")


def find_skippable_hubs(adjacency: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return each hub ``vertex`` that is the higher-degree endpoint of all its new edges."""
    hubs = (
        adjacency.groupBy("vertex")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > HUB_DEGREE)
        .orderBy(F.desc("n_rows"), "vertex")
        .limit(MAX_HUBS)
        .checkpoint()
    )
    smaller_hub = F.when(F.col("u_rows") <= F.col("v_rows"), F.col("u")).otherwise(
        F.col("v")
    )
    required_hubs = (
        new_edges.join(F.broadcast(hubs.toDF("u", "u_rows")), "u")
        .join(F.broadcast(hubs.toDF("v", "v_rows")), "v")
        .select(smaller_hub.alias("vertex"))
        .distinct()
    )
    return (
        hubs.select("vertex")
        .join(F.broadcast(required_hubs), "vertex", "left_anti")
        .checkpoint()
    )


def read_adjacent_edges(
    store: BucketedTable, new_edges: DataFrame, batch_id: int
) -> DataFrame:
    """Return a superset of the stored edges that duplicate or share a triangle with a new edge.

    All edges at both endpoints would suffice, but nearly every batch touches the hubs. A triangle's
    third vertex is also a neighbor of the lower-degree endpoint, so only a hub's edges to those
    neighbors are kept. The cost of a new edge is then proportional to its lower endpoint degree.
    """
    # Exclude rows written by an interrupted attempt at this batch.
    stored_edges = store.read(new_edges.sparkSession).filter(
        F.col("batch_id") < batch_id
    )
    endpoints = new_edges.select(F.explode(F.array("u", "v")).alias("vertex"))
    adjacency = filter_stored_by_vertices(store, stored_edges, endpoints)
    if not (hubs := find_skippable_hubs(adjacency, new_edges)).isEmpty():
        adjacency = adjacency.join(
            F.broadcast(hubs), "vertex", "left_anti"
        ).checkpoint()
        hub_edges = stored_edges.join(
            F.broadcast(hubs.toDF("neighbor")), "neighbor", "left_semi"
        )
        candidates = endpoints.union(adjacency.select("neighbor"))
        adjacency = adjacency.unionByName(
            filter_stored_by_vertices(store, hub_edges, candidates)
        )
    pair = ["vertex", "neighbor"]
    return adjacency.select(
        F.least(*pair).alias("u"), F.greatest(*pair).alias("v"), "load_date"
    )


def stream_triangle_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return ``new_edges``, ``new_triangles`` and cumulative ``triangles`` per ``load_date``.

    An edge is dated by its earliest row and a triangle by its latest edge. Each micro-batch
    searches only the neighborhood of its own edges and logs deltas to the daily counts. A
    late-arriving row can backdate an edge, moving it and its triangles to an earlier date.
    """
    ensure_checkpoint_dir(spark)
    work_dir = claim_work_dir(spark, work_dir, "stream_triangle_count")
    store = get_edge_store(spark, work_dir)
    new_date = F.col("load_date")
    old_date = F.col("old_date")
    date_cols = ["load_date", "old_date"]

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        edges = batch.filter(F.col("u") != F.col("v")).select(
            F.least("u", "v").alias("u"),
            F.greatest("u", "v").alias("v"),
            "load_date",
            F.lit(None).cast("date").alias("old_date"),
        )
        if batch_id > 0:
            adjacent_edges = read_adjacent_edges(store, edges, batch_id)
            edges = edges.unionByName(adjacent_edges.withColumn("old_date", new_date))
        edges = (
            edges.groupBy("u", "v")
            .agg(F.min(new_date).alias("load_date"), F.min(old_date).alias("old_date"))
            .checkpoint()
        )
        # A triangle had a date before this batch only if all of its edges had one.
        existed = (
            old_date[0].isNotNull() & old_date[1].isNotNull() & old_date[2].isNotNull()
        )
        triangles = build_graph(edges, carry=date_cols).triangles.select(
            F.array_max(new_date).alias("load_date"),
            F.when(existed, F.array_max(old_date)).alias("old_date"),
            "w",
        )
        counts = (
            triangles.unionByName(edges.select(*date_cols), allowMissingColumns=True)
            .groupBy(*date_cols)
            .agg(
                F.count_if(F.col("w").isNull()).alias("edges"),
                F.count("w").alias("triangles"),
            )
        )
        # Add counts at the new date and subtract them at the old one, so unchanged rows cancel out.
        # Every date in the batch is logged, even if its delta is zero.
        deltas = F.stack(
            F.lit(2),
            new_date,
            "edges",
            "triangles",
            old_date,
            -counts.edges,
            -counts.triangles,
        )
        (
            counts.select(deltas.alias("load_date", "new_edges", "new_triangles"))
            .filter(new_date.isNotNull())
            .unionByName(batch.select("load_date"), allowMissingColumns=True)
            .groupBy("load_date")
            .agg(
                F.sum("new_edges").alias("new_edges"),
                F.sum("new_triangles").alias("new_triangles"),
            )
            .fillna(0)
            .write.mode("append")
            .parquet(f"{work_dir}/changes/batch_id={batch_id}")
        )
        store_edges(store, edges.filter(~new_date.eqNullSafe(old_date)), batch_id)

    # Process a backlog in one micro-batch, as several large ones would rescan the same neighborhoods.
    (
        open_stream(
            spark, f"{data_dir}/graph_edges.parquet", EDGE_SCHEMA, batch_bytes=None
        )
        .writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    # Deduplicate the identical rows logged by a replayed batch. The window sees one row per day.
    return (
        spark.read.parquet(f"{work_dir}/changes")
        .distinct()
        .groupBy("load_date")
        .agg(
            F.sum("new_edges").alias("new_edges"),
            F.sum("new_triangles").alias("new_triangles"),
        )
        .withColumn(
            "triangles", F.sum("new_triangles").over(Window.orderBy("load_date"))
        )
    )


def stream_triangle_estimate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    colors: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_rows`` (rows so far with both endpoints) and a color-sampled triangle ``estimate``.

    A vertex's color is a hash of its id, so it is stable across batches. Only edges whose endpoints
    share a color are stored, about one in ``colors``.
    """
    work_dir = claim_work_dir(
        spark, work_dir, "stream_triangle_estimate", colors=colors, seed=seed
    )
    u, v = F.col("u"), F.col("v")
    is_monochrome = random_color(u, colors, seed) == random_color(v, colors, seed)

    def sample_batch(batch: DataFrame, batch_id: int) -> None:
        metrics = Observation()
        sampled = batch.observe(metrics, F.count("*").alias("n")).filter(
            is_monochrome & (u != v)
        )
        sampled.write.mode("append").parquet(f"{work_dir}/edges")
        n_rows = F.lit(metrics.get["n"]).cast("long")
        batch_size = spark.range(1, numPartitions=1).select(n_rows.alias("n_rows"))
        batch_size.write.mode("append").parquet(f"{work_dir}/sizes/batch_id={batch_id}")

    (
        open_stream(spark, f"{data_dir}/graph_edges.parquet", EDGE_SCHEMA)
        .filter(u.isNotNull() & v.isNotNull())
        .select(u, v)
        .writeStream.foreachBatch(sample_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    # Replaying a micro-batch is idempotent: its size row and its edges are both deduplicated.
    n_rows = (
        spark.read.parquet(f"{work_dir}/sizes").distinct().agg(F.sum("n_rows")).scalar()
    )
    return (
        build_graph(spark.read.parquet(f"{work_dir}/edges"))
        .triangles.agg((F.count("*") * colors**2).alias("estimate"))
        .select(n_rows.alias("n_rows"), "estimate")
    )


JOBS = (stream_triangle_count, stream_triangle_estimate)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Count the triangles of an edge stream.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds graph_edges.parquet")
    parser.add_argument("output", help="new folder for the result so far")
    parser.add_argument(
        "--work-dir", help="folder for the job's state; reuse it to resume"
    )
    for option in ("--colors", "--seed"):
        parser.add_argument(option, type=int)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
