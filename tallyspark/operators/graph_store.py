"""Persist a graph's adjacency lists as a table for reuse across triangle jobs.

Ranking vertices and building adjacency lists accounts for most of a triangle job's shuffle. The
store does this once per version of an edge table. The lists are bucketed by vertex, so joins only
shuffle the edges. A high-degree vertex's short list is replicated across several buckets, and the
edges that reference it are distributed among the replicas by salting.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import triangles
from tallyspark.operators.buckets import BucketedTable
from tallyspark.operators.triangles import Graph
from tallyspark.workspace import ensure_checkpoint_dir, has_part_file

ADJACENCY_LIST_SCHEMA = (
    "u long, salt int, neighbors array<long>, neighbor_salts array<int>"
)
MANIFEST_SCHEMA = "attempt string, n_buckets int, n_bytes long"


def fingerprint_table_files(spark: SparkSession, path: str) -> str:
    """Fingerprint a table using only its file paths, sizes and modification times."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return files.agg(
        F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(file_hash)))
    ).first()[0]


def get_adjacency_table(
    base_dir: str, attempt_id: str, n_buckets: int
) -> BucketedTable:
    return BucketedTable(
        f"{base_dir}/lists-{attempt_id}",
        ADJACENCY_LIST_SCHEMA,
        ("u", "salt"),
        n_buckets,
    )


def write_adjacency_lists(edges: DataFrame, base_dir: str, n_buckets: int) -> None:
    """Write the adjacency lists for ``edges``, then commit them by writing the manifest."""

    def n_salts(n_rows: Column) -> Column:
        return triangles.n_salts(n_rows, n_buckets).cast("int")

    spark = edges.sparkSession
    attempt_id = uuid.uuid4().hex
    adjacency = (
        triangles.forward_neighbors(edges, (), ())
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts(F.col("n_rows")) - 1))
        )
        .select("u", "salt", "neighbors", F.transform("neighbor_rows", n_salts))
    )
    table = get_adjacency_table(base_dir, attempt_id, n_buckets)
    table.append(adjacency)
    manifest = table.read(spark).agg(
        F.lit(attempt_id).alias("attempt"),
        F.lit(n_buckets).alias("n_buckets"),
        F.zeroifnull(F.sum(triangles.estimate_adjacency_bytes(1))).alias("n_bytes"),
    )
    manifest.write.mode("append").parquet(f"{base_dir}/manifest")


def get_or_build_graph(spark: SparkSession, edges_path: str, graph_dir: str) -> Graph:
    """Return the graph of the Parquet table at ``edges_path`` from the store in ``graph_dir``.

    If the store has no adjacency lists for the table's current files, they are built first, with
    one bucket per shuffle partition. Lists for earlier versions of the table are retained.
    """
    ensure_checkpoint_dir(spark)
    base_dir = f"{graph_dir}/{fingerprint_table_files(spark, edges_path)}"
    if not has_part_file(spark, f"{base_dir}/manifest"):
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_adjacency_lists(spark.read.parquet(edges_path), base_dir, n_buckets)
    manifests = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{base_dir}/manifest")
    attempt_id, n_buckets, n_bytes = manifests.orderBy("attempt").first()

    replicas = get_adjacency_table(base_dir, attempt_id, n_buckets).read(spark)
    adjacency = replicas.filter(F.col("salt") == 0).drop("salt")
    u_side = triangles.explode_neighbors(adjacency)
    if n_bytes <= triangles.MAX_BROADCAST_BYTES:
        triangles_df = triangles.close_triangles(u_side, F.broadcast(adjacency), ["v"])
    else:
        salt = F.pmod(F.xxhash64("u"), F.col("neighbor_salts")[F.col("position")]).cast(
            "int"
        )
        v_side = replicas.hint(triangles.choose_join_strategy(n_bytes, n_buckets))
        triangles_df = triangles.close_triangles(
            u_side.withColumn("salt", salt), v_side, ["v", "salt"]
        )
    return Graph(
        edges=adjacency.select("u", F.explode("neighbors").alias("v")),
        triangles=triangles_df,
    )


def load_graph(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> Graph:
    """Load the ``graph_edges`` graph via the store in ``graph_dir``, or build it for single use."""
    path = f"{data_dir}/graph_edges.parquet"
    if graph_dir is None:
        return triangles.build_graph(spark.read.parquet(path))
    return get_or_build_graph(spark, path, graph_dir)
