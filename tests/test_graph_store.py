"""Tests for the bucketed graph store: correctness, cache invalidation and shuffle avoidance."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import skew, triangles
from tallyspark.operators.graph_store import load_graph
from tallyspark.plans import cohesion, graphs, triangle_counts
from tallyspark.streaming import triangles as edge_stream
from tests.tables import assert_matches_sql, day, append_rows

GRAPH_STORE_JOBS = [
    triangle_counts.triangle_count,
    triangle_counts.list_triangles,
    triangle_counts.triangles_by_color_triple,
    triangle_counts.vertex_clustering,
    triangle_counts.edge_support,
]


def test_store_supports_k_truss_and_empty_graph(
    spark, awkward_dir, empty_dir, tmp_path
):
    truss_df = cohesion.k_truss(spark, awkward_dir, graph_dir=os.path.relpath(tmp_path))
    assert list(tmp_path.glob("*/lists-*/*.parquet"))
    assert sorted(truss_df.collect()) == sorted(
        cohesion.k_truss(spark, awkward_dir).collect()
    )
    assert triangle_counts.triangle_count(
        spark, empty_dir, str(tmp_path)
    ).collect() == [(0,)]


def test_job_on_stored_graph_shuffles_only_probe_rows(
    spark, tmp_path, monkeypatch, work_done
):
    monkeypatch.setattr(triangles, "MAX_BROADCAST_BYTES", 0)
    # A path's single-neighbor adjacency lists emit no probes. Only the triangle's first vertex does.
    rows = [(n, n + 1, day(3)) for n in range(20_000)] + [(0, 2, day(3))]
    data_dir = append_rows(tmp_path, "graph_edges", rows)
    graph_dir = str(tmp_path / "store")
    load_graph(spark, data_dir, graph_dir)

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    with work_done() as metrics:
        assert triangle_counts.triangle_count(
            session, data_dir, graph_dir
        ).collect() == [(1,)]
    assert metrics["shuffled"] < 20 and metrics["written"] == 0


def test_store_refreshes_on_source_change_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def count_triangles():
        return triangle_counts.triangle_count(
            spark, str(tmp_path), f"{tmp_path}/store"
        ).first()[0]

    clique = itertools.combinations(range(4), 2)
    append_rows(tmp_path, "graph_edges", [(u, v, day(3)) for u, v in clique])
    assert count_triangles() == 4
    append_rows(tmp_path, "graph_edges", [(9, 0, day(4)), (9, 1, day(4))])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("pyspark.sql.DataFrameWriter.parquet", lambda *_: 1 / 0)
        count_triangles()
    assert count_triangles() == 5


def test_large_batch_does_not_shuffle_stored_edges(
    spark, tmp_path, monkeypatch, work_done
):
    monkeypatch.setattr(edge_stream, "MAX_LISTED_VERTICES", 0)
    monkeypatch.setattr(edge_stream, "MAX_BROADCAST_VERTICES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1_000)
    rows = [(n, n + 1, day(3)) for n in range(50_000)]
    rows += [(-1, -n, day(3)) for n in range(2, 25_000)]
    data_dir = append_rows(tmp_path, "graph_edges", rows)
    work_dir = str(tmp_path / "state")
    edge_stream.stream_triangle_count(spark, data_dir, work_dir)
    stored_df = spark.read.parquet(f"{work_dir}/edges")
    assert (
        stored_df.filter("vertex = -1").select(F.input_file_name()).distinct().count()
        > 3
    )

    append_rows(
        tmp_path, "graph_edges", [(n, n + 2, day(4)) for n in range(0, 500, 10)]
    )
    with work_done() as metrics:
        daily_df = edge_stream.stream_triangle_count(spark, data_dir, work_dir)
    assert sorted(daily_df.collect()) == [
        (day(3), len(rows), 0, 0),
        (day(4), 50, 50, 50),
    ]
    assert metrics["shuffled"] < 2_000


@pytest.mark.parametrize("is_huge", [False, True])
def test_batch_touching_hubs_does_not_shuffle_their_stored_edges(
    spark, tmp_path, monkeypatch, work_done, is_huge
):
    if is_huge:
        monkeypatch.setattr(edge_stream, "MAX_LISTED_VERTICES", 0)
        monkeypatch.setattr(edge_stream, "MAX_BROADCAST_VERTICES", 0)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 1_000)
    # Two adjacent hubs: one connects to the even vertices of a path, the other to the odd ones.
    rows = [(n, n + 1, day(3)) for n in range(40_000)] + [(-1, -2, day(3))]
    rows += [(-1 - n % 2, n, day(3)) for n in range(40_000)]
    data_dir = append_rows(tmp_path, "graph_edges", rows)
    work_dir = str(tmp_path / "state")
    edge_stream.stream_triangle_count(spark, data_dir, work_dir)

    # Each edge to the other hub closes three triangles; a new vertex adjacent to both closes one.
    edges = [(-2, n, day(4)) for n in range(10, 210, 10)] + [
        (-3, -1, day(4)),
        (-3, -2, day(4)),
    ]
    append_rows(tmp_path, "graph_edges", edges)
    with work_done() as metrics:
        daily_df = edge_stream.stream_triangle_count(spark, data_dir, work_dir)
    assert sorted(daily_df.collect()) == [
        (day(3), len(rows), 0, 0),
        (day(4), 22, 61, 61),
    ]
    assert metrics["shuffled"] < 2_000


def test_hub_pruning_is_exact_with_late_and_duplicate_edges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(edge_stream, "HUB_DEGREE", 4)
    rng = random.Random(3)
    job = edge_stream.stream_triangle_count
    for n_rows in (300, 25, 25):
        edges = [
            rng.choices(range(60), [1 / n for n in range(1, 61)], k=2)
            for _ in range(n_rows)
        ]
        rows = [(u, v, day(rng.randint(3, 6))) for u, v in edges]
        data_dir = append_rows(tmp_path, "graph_edges", rows)
        assert_matches_sql(job(spark, data_dir, str(tmp_path / "state")), job, data_dir)


def test_adjacency_raises_only_above_max_degree(spark, tmp_path):
    rows = [(0, n, day(3)) for n in range(1, 21)] + [(1, 2, day(3))] * 100
    data_dir = append_rows(tmp_path, "graph_edges", rows)
    assert_matches_sql(
        graphs.adjacency(spark, data_dir, max_degree=20), graphs.adjacency, data_dir
    )
    with pytest.raises(
        ValueError, match="vertex 0 has 20 neighbors.*use adjacency_blocks"
    ):
        graphs.adjacency(spark, data_dir, max_degree=19)
