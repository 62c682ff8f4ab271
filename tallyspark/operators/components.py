"""Connected components of graphs that are too large for one task."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.skew import salted_join
from tallyspark.workspace import new_work_dir_path

# A group (hyperedge) is a row of connected members, such as an edge's two endpoints or a triangle's
# three edges. Each member is specified by its integer key columns.
MemberColumns = Sequence[Sequence[str]]
ENDPOINT_COLUMNS = (("u",), ("v",))

LINKS_PER_BUCKET = 200_000
ROWS_PER_SLICE = 200_000


def iter_table_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk ``batches`` of any size into tables of at most ``ROWS_PER_SLICE`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch.slice(0, ROWS_PER_SLICE - n_rows))
            batch = batch.slice(buffer[-1].num_rows)
            n_rows = n_rows + buffer[-1].num_rows
            if n_rows == ROWS_PER_SLICE:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def connected_components(groups: DataFrame, members: MemberColumns) -> DataFrame:
    """Connect the members of every group, and label each member with its component's root.

    The output uses the first member's column names for nodes, and the same names prefixed with
    ``root_`` for roots. Tasks find the components of bounded subgraphs in memory and contract them
    to node-to-root links. The links are then shuffled by node to merge the different roots assigned
    to the same node. Nodes that are not roots are excluded from later iterations, so the graph
    shrinks geometrically regardless of its diameter.
    """
    spark = groups.sparkSession
    work_dir = new_work_dir_path(spark, "components")
    node_cols = list(members[0])
    root_cols = [f"root_{name}" for name in node_cols]
    schema = (
        ", ".join(f"{name} long" for name in node_cols + root_cols)
        + ", settled boolean, active boolean"
    )

    def contract(table: pa.Table, member_cols: MemberColumns) -> pa.Table:
        """Link each node in ``table`` to the node with the lowest hash in its local component."""
        # Concatenate the member columns and encode each distinct node as an integer.
        endpoints = pd.DataFrame(
            {
                name: np.concatenate(
                    [table[m[i]].to_numpy() for m in member_cols], dtype="i8"
                )
                for i, name in enumerate(node_cols)
            }
        )
        codes = endpoints.groupby(node_cols, sort=False).ngroup().to_numpy()
        row_indices = np.empty(codes.max() + 1, dtype=np.int64)
        row_indices[codes] = np.arange(len(codes))
        # Rank nodes by hash so that all tasks prefer the same roots and a path of sorted IDs is
        # not a worst case.
        nodes = endpoints.iloc[row_indices]
        by_hash = np.lexsort(
            [*nodes.to_numpy().T, pd.util.hash_pandas_object(nodes, index=False)]
        )
        nodes = nodes.to_numpy()[by_hash]
        *sources, targets = np.argsort(by_hash)[codes].reshape(len(member_cols), -1)

        # Union-find: attach each link's larger root to its smaller root until convergence.
        parent = np.arange(len(nodes))
        left = np.concatenate(sources)
        right = np.tile(targets, len(sources))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            left, right = parent[left], parent[right]
            left, right = left[left != right], right[left != right]

        # Only a former root can occur in other tasks. It stays active only if merged with another.
        was_root = np.bincount(targets, minlength=len(nodes)) > 0
        roots_merged = np.bincount(parent[was_root], minlength=len(nodes))[parent] > 1
        columns = [*nodes.T, *nodes[parent].T, ~was_root, was_root & roots_merged]
        return pa.table(columns, names=[*node_cols, *root_cols, "settled", "active"])

    def contract_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_table_slices(batches):
            yield from contract(table, members).to_batches()

    # Contracting before the first shuffle leaves even a high-degree node with one link per slice.
    groups.mapInArrow(contract_slices, schema).write.parquet(f"{work_dir}/links-0")
    active = spark.read.schema(schema).parquet(f"{work_dir}/links-0")
    settled_by_iteration = []
    for iteration in itertools.count(1):
        n_buckets = max(math.ceil(active.count() / LINKS_PER_BUCKET), 1)
        (
            active.select(*node_cols, *root_cols)
            .groupBy(
                F.pmod(F.xxhash64(*node_cols, F.lit(iteration)), n_buckets).alias(
                    "bucket"
                )
            )
            .applyInArrow(lambda table: contract(table, (node_cols, root_cols)), schema)
            .write.parquet(f"{work_dir}/links-{iteration}")
        )
        links = spark.read.schema(schema).parquet(f"{work_dir}/links-{iteration}")
        if n_buckets == 1:
            break
        settled_by_iteration.append(
            links.where(F.col("settled")).select(*node_cols, *root_cols)
        )
        active = links.where(F.col("active"))

    # Propagate labels backward: each settled node inherits its root's label from later iterations.
    labels = links.where(F.array(*node_cols) != F.array(*root_cols)).select(
        *node_cols, *root_cols
    )
    final_cols = [f"final_{name}" for name in node_cols]
    for iteration, settled in enumerate(reversed(settled_by_iteration)):
        root_sizes = settled.groupBy(root_cols).agg(F.count("*").alias("n_rows"))
        (
            salted_join(
                settled,
                labels.toDF(*root_cols, *final_cols),
                root_cols,
                root_sizes,
                "left",
            )
            .select(
                *node_cols,
                *[
                    F.coalesce(new, old).alias(old)
                    for new, old in zip(final_cols, root_cols)
                ],
            )
            .unionByName(labels)
            .write.parquet(f"{work_dir}/labels-{iteration}")
        )
        labels = spark.read.schema(labels.schema).parquet(
            f"{work_dir}/labels-{iteration}"
        )
    # Only the final roots are still unlabeled, so label each with itself.
    return labels.union(
        labels.select(root_cols).distinct().select(*root_cols, *root_cols)
    )
