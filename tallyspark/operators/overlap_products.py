"""Count triangles among overlapping cliques by matrix multiplication, without enumerating them.

Vertices are classes of parts, and two classes are adjacent if they share an order. The number of
these edges is quadratic in order size, so they are never shuffled. Instead, classes are partitioned
into blocks, and each cell receives the orders of three blocks and computes their adjacency with a
local matrix product.

Input rows have ``u``, a class ``v``, a ``kind`` and a ``weight``. Depending on ``kind``, ``u`` is
an order containing the ``weight`` parts of ``v``, or a class or part with ``weight`` loose edges to
``v``. A loose edge is one not covered by any order. Class and part IDs are row numbers, which are
evenly distributed modulo an odd number.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import triangle_cells

SHARED_ORDER = 0
LOOSE_BETWEEN = 1
LOOSE_FROM_PART = 2

# Approximate row and column count of a cell's matrices (8 MB per matrix).
CLASSES_PER_BLOCK = 1_000


def compute_block_count(n_classes: int, n_memberships: int, n_loose_edges: int) -> int:
    """Return an odd block count large enough for a cell's matrices and rows to fit in one task."""
    for_matrices = math.ceil(n_classes / CLASSES_PER_BLOCK)
    for_orders = math.ceil(3 * n_memberships / triangle_cells.EDGES_PER_CELL)
    return (
        max(for_matrices, for_orders, triangle_cells.colors_needed(n_loose_edges)) | 1
    )


def weight_dot_products(
    u: np.ndarray,
    v: np.ndarray,
    weight: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the dot product of weights over ``u`` for each ``left`` and ``right`` class pair."""
    unique_u, u_index = np.unique(u, return_inverse=True)
    total = np.zeros((len(left), len(right)))
    sides = [(classes, np.isin(v, classes)) for classes in (left, right)]
    for start in range(0, len(unique_u), CLASSES_PER_BLOCK):
        n_rows = min(CLASSES_PER_BLOCK, len(unique_u) - start)
        matrices = []
        for classes, side_mask in sides:
            mask = side_mask & (start <= u_index) & (u_index < start + n_rows)
            matrices.append(np.zeros((n_rows, len(classes))))
            matrices[-1][u_index[mask] - start, np.searchsorted(classes, v[mask])] = (
                weight[mask]
            )
        total += matrices[0].T @ matrices[1]
    return total


def count_block_triangles(table: pa.Table, blocks: list[int], n_blocks: int) -> int:
    """Count weighted triangles with an edge between the first two ``blocks`` and apex in the third.

    A triangle of three mutually adjacent classes is counted once per edge. Other triangles are
    found at only one edge, so their weight is tripled to match.
    """
    u, v, kind, weight = (
        table[name].to_numpy() for name in ("u", "v", "kind", "weight")
    )
    is_order, is_class, is_part = (
        kind == k for k in (SHARED_ORDER, LOOSE_BETWEEN, LOOSE_FROM_PART)
    )
    classes, first_indices = np.unique(v[is_order], return_index=True)
    block_masks = [classes % n_blocks == block for block in blocks]
    left, right, apex = (classes[mask] for mask in block_masks)
    n_left, n_right, n_apex = (
        weight[is_order][first_indices][mask] for mask in block_masks
    )

    def build_adjacency(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        overlap = weight_dot_products(
            u[is_order], v[is_order], weight[is_order], src, dst
        )
        return (overlap > 0) & (src[:, None] != dst)

    class_wedges = (
        (build_adjacency(left, apex) * n_apex.astype(float))
        @ build_adjacency(apex, right)
    ).astype(int)
    part_wedges = weight_dot_products(
        u[is_part], v[is_part], weight[is_part], left, right
    )
    edge_mask = build_adjacency(left, right) & (
        (blocks[0] != blocks[1]) | (left[:, None] < right)
    )
    endpoints = np.array([u[is_class], v[is_class]])
    endpoints = np.where(
        endpoints[0] % n_blocks == blocks[0], endpoints, endpoints[::-1]
    )
    loose_edge_wedges = class_wedges[
        np.searchsorted(left, endpoints[0]), np.searchsorted(right, endpoints[1])
    ]
    return (
        (np.outer(n_left, n_right) * class_wedges)[edge_mask].sum()
        + 3 * part_wedges[edge_mask].astype(int).sum()
        + 3 * (weight[is_class] * loose_edge_wedges).sum()
    )


def count_triangles_by_matmul(df: DataFrame, n_blocks: int) -> DataFrame:
    """Count the ``triangles`` of parts that span three classes, or two classes and a loose part."""

    def count_cell_triangles(key: tuple, cell: pa.Table) -> pa.Table:
        blocks = [block.as_py() for block in key]
        return pa.table({"thrice": [count_block_triangles(cell, blocks, n_blocks)]})

    kind, x, y = F.col("kind"), F.col("x"), F.col("y")
    u_block, v_block = (
        F.pmod(endpoint, n_blocks).cast("int") for endpoint in ("u", "v")
    )
    all_blocks = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    neighbor_blocks = F.when(kind == LOOSE_BETWEEN, F.array(u_block)).otherwise(
        all_blocks
    )
    apex_blocks = F.when(kind == LOOSE_FROM_PART, F.array(u_block)).otherwise(
        all_blocks
    )
    # Also replicate a class's orders to the cells where it appears only as the apex.
    is_apex_only = (kind == SHARED_ORDER) & (x <= y) & (x != v_block) & (y != v_block)
    edge_cell = F.array(F.least(v_block, x), F.greatest(v_block, x), y)
    cells = F.when(is_apex_only, F.array(edge_cell, F.array(x, y, v_block))).otherwise(
        F.array(edge_cell)
    )

    # The data is small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = {name: F.col("cell")[i] for i, name in enumerate(("left", "right", "tip"))}
    return (
        df.repartition(n_partitions, "u", "v")
        .withColumn("x", F.explode(neighbor_blocks))
        .withColumn("y", F.explode(apex_blocks))
        .select("u", "v", "kind", "weight", F.explode(cells).alias("cell"))
        .withColumns(keys)
        .drop("cell")
        .repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(count_cell_triangles, "thrice long")
        .agg((F.sum(F.col("thrice").cast("decimal(20, 0)")) / 3).alias("triangles"))
    )
