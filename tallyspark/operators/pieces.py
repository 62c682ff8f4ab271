"""Locality-preserving graph partitioning with bounded partition weight."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.workspace import new_work_dir_path, materialize


def partition_graph(edges: DataFrame, max_weight: int) -> DataFrame:
    """Assign each node ``u`` to a partition (``piece``) so that paths rarely cross partitions.

    ``edges`` must contain each edge ``(u, v)`` in both directions, with the ``weight`` of ``u``. In
    each iteration, every cluster is labeled with the minimum hash among itself and its neighbors,
    and clusters with the same label merge, roughly halving path lengths. Clusters whose combined
    weight would exceed ``max_weight`` are finalized instead, so only a single-node partition can
    exceed the limit.

    A cluster has no more edges than its nodes do, so using degrees as weights prevents hot keys.
    """
    work_dir = new_work_dir_path(edges.sparkSession, "pieces")
    edges = materialize(edges.select("u", "v", "weight"), f"{work_dir}/arcs-0")
    nodes, merges = edges.select("u").distinct(), []
    for iteration in itertools.count(1):
        if edges.isEmpty():
            break
        min_hash = F.min(
            F.least(*[F.xxhash64(col, F.lit(iteration)) for col in ("u", "v")])
        )
        merged = materialize(
            edges.groupBy("u")
            .agg(min_hash.alias("cluster"), F.max("weight").alias("weight"))
            .withColumn("weight", F.sum("weight").over(Window.partitionBy("cluster")))
            .filter(F.col("weight") <= max_weight),
            f"{work_dir}/merges-{iteration}",
        )
        merges.append(merged.select("u", "cluster"))
        edges = materialize(
            edges.select("u", "v")
            .join(merged, "u")
            .join(merges[-1].toDF("v", "other"), "v")
            .filter(F.col("cluster") != F.col("other"))
            .select(F.col("cluster").alias("u"), F.col("other").alias("v"), "weight")
            .distinct(),
            f"{work_dir}/arcs-{iteration}",
        )

    # Resolve the merges in reverse order, so that only the final join is as large as the graph.
    partitions = nodes.select("u", F.col("u").alias("piece")).limit(0)
    for merged in reversed([nodes.select("u", F.col("u").alias("cluster")), *merges]):
        partitions = merged.join(
            partitions.toDF("cluster", "piece"), "cluster", "left"
        ).select("u", F.coalesce("piece", "cluster").alias("piece"))
    return materialize(partitions, f"{work_dir}/pieces")
