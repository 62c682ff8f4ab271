"""Test single-shuffle triangle counting against brute-force and adjacency-list results."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import overlap_products, triangle_cells
from tallyspark.plans import triangle_counts, triangle_estimates
from tests import brute_force
from tests.tables import append_rows

ESTIMATOR_JOBS = [
    triangle_estimates.approx_triangles_edge_partitions,
    triangle_estimates.approx_triangles_node_colors,
    triangle_estimates.median_triangle_estimate,
]


@pytest.mark.parametrize("n_colors", [2, 3, 5, 8])
def test_counts_each_triangle_once_for_any_color_count(
    spark, awkward_dir, monkeypatch, n_colors
):
    monkeypatch.setattr(triangle_cells, "colors_needed", lambda n_rows: n_colors)
    monkeypatch.setattr(triangle_cells, "WEDGES_PER_STEP", 7)
    edge_lists = [
        brute_force.read_pairs(awkward_dir),
        [],
        list(itertools.combinations(range(30), 2)),
    ]
    rows = [
        (graph_id, *pair) for graph_id, pairs in enumerate(edge_lists) for pair in pairs
    ]
    counts = triangle_cells.count_in_cells(
        spark.createDataFrame(rows, ["part", "u", "v"]), 3, 600
    )
    assert dict(counts.groupBy("part").agg(F.sum("triangles")).collect()) == {
        0: len(brute_force.triangles(edge_lists[0])),
        2: math.comb(30, 3),
    }


@pytest.mark.parametrize("job", ESTIMATOR_JOBS)
def test_cell_and_adjacency_list_estimates_match(spark, data_dir, monkeypatch, job):
    cell_estimates = sorted(job(spark, data_dir, 3).collect())
    monkeypatch.setattr(triangle_cells, "MAX_COLORS", 0)
    assert sorted(job(spark, data_dir, 3).collect()) == cell_estimates


def test_cell_estimate_does_not_checkpoint_or_write(
    spark, awkward_dir, monkeypatch, work_done
):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    with work_done() as metrics:
        triangle_estimates.approx_triangles_edge_partitions(
            spark, awkward_dir
        ).collect()
    assert metrics["written"] == 0 and metrics["shuffled"] < 2 * len(
        brute_force.read_pairs(awkward_dir)
    )


@pytest.mark.parametrize("products_per_triangle", [0, 10**9])
def test_matmul_and_enumeration_are_exact_for_irregular_large_orders(
    spark, tmp_path, monkeypatch, products_per_triangle
):
    monkeypatch.setattr(triangle_counts, "PRODUCTS_PER_TRIANGLE", products_per_triangle)
    monkeypatch.setattr(overlap_products, "CLASSES_PER_BLOCK", 17)
    monkeypatch.setattr(triangle_counts, "PARTS_PER_BLOCK", 20)
    rng = random.Random(1)
    adjacency = np.zeros((300, 300), dtype=np.int64)
    orders = [rng.sample(range(300), size) for size in [70] * 7 + [2, 3, 9] * 60]
    for parts in orders:
        adjacency[np.ix_(parts, parts)] = 1
    np.fill_diagonal(adjacency, 0)
    append_rows(
        tmp_path,
        "lineitem",
        [(n, part) for n, parts in enumerate(orders) for part in parts],
    )
    assert triangle_counts.ordered_together_triangles(
        spark, str(tmp_path)
    ).collect() == [
        (
            adjacency.any(axis=0).sum(),
            adjacency.sum() // 2,
            (adjacency @ adjacency * adjacency).sum() // 6,
        )
    ]


def test_matmul_shuffles_orders_instead_of_pairs(spark, work_done):
    incidence = np.random.default_rng(2).random((8, 900)) < 0.3
    sizes = 1 + np.arange(900) % 3
    orders, classes = incidence.nonzero()
    memberships = np.column_stack(
        [orders, classes, 0 * orders, sizes[classes]]
    ).tolist()
    memberships_df = spark.createDataFrame(
        memberships, "u long, v long, kind int, weight long"
    )
    with work_done() as metrics:
        (triangles,) = overlap_products.count_triangles_by_matmul(
            memberships_df, 3
        ).first()
    adjacency = (incidence.T @ incidence) & ~np.eye(900, dtype=bool)
    weighted = adjacency * sizes.astype(float)
    assert triangles == int(np.trace(weighted @ weighted @ weighted)) // 6
    assert metrics["shuffled"] < adjacency.sum() / 10


def test_cell_sizes_are_bounded_under_degree_skew(spark, monkeypatch):
    monkeypatch.setattr(triangle_cells, "EDGES_PER_CELL", 10_000)
    monkeypatch.setattr(triangle_cells, "count_cell", lambda u, v: len(u))
    id_col = F.col("id")
    edges = spark.range(1, 90_001).select(
        F.lit(0).alias("part"),
        F.when(id_col % 3 == 0, 0).otherwise(-id_col).alias("u"),
        id_col.alias("v"),
    )
    assert triangle_cells.can_count_in_cells(
        90_000
    ) and not triangle_cells.can_count_in_cells(120_000)
    cell_sizes = triangle_cells.count_in_cells(edges, 1, 90_000)
    assert cell_sizes.agg(F.max("triangles")).first()[0] < 20_000
