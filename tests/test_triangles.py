"""Test triangle enumeration, triangle count estimators and edge file reports."""

import itertools
import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyspark.functions.coloring import random_color
from tallyspark.operators.triangles import (
    build_graph,
    count_triangles,
    forward_neighbors,
)
from tallyspark.plans import (
    graphs,
    triangle_counts,
    triangle_estimates,
    triangle_reports,
)
from tallyspark.sources.text_files import read_edges
from tallyspark.workspace import ensure_checkpoint_dir
from tests import brute_force
from tests.tables import (
    MALFORMED_EDGES,
    MAX_LONG,
    MIN_LONG,
    assert_matches_sql,
    day,
    append_rows,
)


def make_clique_edges(size):
    return list(itertools.combinations(range(size), 2))


def make_wheel_edges(spokes):
    return [
        edge for n in range(1, spokes + 1) for edge in ((0, n), (n, n % spokes + 1))
    ]


def test_counts_edges_and_triangles_per_graph_key(spark):
    cases = {
        "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 4, 0),
        "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (None, 1)], 3, 1),
        "extreme": ([(MIN_LONG, 0), (0, MAX_LONG), (MAX_LONG, MIN_LONG)], 3, 1),
        "clique": (make_clique_edges(130), math.comb(130, 2), math.comb(130, 3)),
        "wheel": (make_wheel_edges(500), 1000, 500),
    }
    rows = [(name, u, v) for name, (pairs, _, _) in cases.items() for u, v in pairs]
    counts = count_triangles(
        spark.createDataFrame(rows, "name string, u long, v long"), ["name"]
    )
    assert sorted(counts.collect()) == sorted(
        (name, *cases[name][1:]) for name in cases
    )


def test_small_graph_enumeration_uses_single_shuffle(spark, work_done):
    pairs = make_clique_edges(120) + [
        (2, 1),
        (3, 3),
        (None, 1),
        (MIN_LONG, 0),
        (1, MIN_LONG),
    ]
    rows = [(name, u, v) for name in "ab" for u, v in pairs] + [
        ("c", *edge) for edge in make_wheel_edges(50)
    ]
    edges = spark.createDataFrame(rows, "name string, u long, v long")
    graph = build_graph(edges, ["name"], small_graphs=True)
    with work_done() as metrics:
        counts = graph.triangles.groupBy("name").count().collect()
    assert dict(counts) == {
        "a": math.comb(120, 3) + 1,
        "b": math.comb(120, 3) + 1,
        "c": 50,
    }
    assert metrics["shuffled"] < len(rows) + 10
    assert graph.edges.count() == 2 * (math.comb(120, 2) + 2) + 100
    with pytest.raises(ValueError, match="needs keys"):
        build_graph(edges, small_graphs=True)


def test_counts_join_to_input_with_aqe_disabled(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    job = triangle_counts.graph_transitivity
    assert_matches_sql(job(session, awkward_dir), job, awkward_dir)


def test_hub_with_smallest_id_has_no_forward_neighbors(spark):
    ensure_checkpoint_dir(spark)
    adjacency_df = forward_neighbors(
        spark.createDataFrame(make_wheel_edges(5000), "u int, v long"), [], []
    )
    assert adjacency_df.agg(F.max(F.size("neighbors")), F.min("u")).first() == (3, 1)


def test_triangles_include_edge_attributes(spark, awkward_dir, tiny_limits):
    pairs = brute_force.read_pairs(awkward_dir)
    labels = {
        edge: label
        for label, edge in enumerate(brute_force.compute_edge_supports(pairs))
    }
    edges = spark.createDataFrame(
        [(*e, n) for e, n in labels.items()], "u long, v long, label long"
    )
    triangles = build_graph(edges, carry=["label"]).triangles.collect()
    assert sorted(tuple(sorted(row[:3])) for row in triangles) == sorted(
        brute_force.triangles(pairs)
    )
    for *vertices, edge_labels in triangles:
        assert set(edge_labels) == {
            labels[edge] for edge in itertools.combinations(sorted(vertices), 2)
        }


@pytest.mark.parametrize(
    "job",
    [
        triangle_counts.edge_support,
        triangle_counts.graph_transitivity,
        triangle_counts.word_graph_triangles,
        triangle_counts.ordered_together_triangles,
    ],
)
def test_large_graph_code_paths_match_sql(spark, awkward_dir, tiny_limits, job):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


def test_large_orders_are_counted_without_enumerating_pairs(spark, tmp_path):
    rows = [(1, part) for part in range(60_000)] + [
        (2, part) for part in range(50_000, 90_000)
    ]
    rows += [(3, 0), (3, 89_999), (4, -1), (4, 1), (4, 2)] + [(5, -7)] * 1000
    result = triangle_counts.ordered_together_triangles(
        spark, append_rows(tmp_path, "lineitem", rows)
    )
    n_edges, n_triangles = (
        math.comb(60_000, k) + math.comb(40_000, k) - math.comb(10_000, k)
        for k in (2, 3)
    )
    assert result.collect() == [(90_001, n_edges + 3, n_triangles + 10_000 + 1)]


def test_orders_with_null_keys_and_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyspark.operators.skew.ROWS_PER_SALT", 2)
    monkeypatch.setattr("tallyspark.operators.triangles.LOW_DEGREE", 1)
    monkeypatch.setattr("tallyspark.operators.triangles.MAX_BROADCAST_BYTES", 0)
    rows = [
        (order, part) for order in (1, 2, 2) for part in (MIN_LONG, 0, MAX_LONG, None)
    ]
    # Rows with a null order key are grouped into a single order.
    rows += [(None, 0), (None, 5), (3, 5), (3, MAX_LONG), (4, 6), (4, 6), (5, None)]
    result = triangle_counts.ordered_together_triangles(
        spark, append_rows(tmp_path, "lineitem", rows)
    )
    assert result.collect() == [(4, 5, 2)]


def test_counts_triangles_in_large_overlapping_orders(spark, tmp_path):
    # The first 20 orders form a chain in which consecutive orders share 1,000 parts.
    starts = [4000 * n for n in range(20)] + [10**6 * n for n in range(1, 11)]
    rows = [(start, start + n) for start in starts for n in range(5000)]
    result = triangle_counts.ordered_together_triangles(
        spark, append_rows(tmp_path, "lineitem", rows)
    )
    expected = tuple(
        30 * math.comb(5000, k) - 19 * math.comb(1000, k) for k in (1, 2, 3)
    )
    assert result.collect() == [expected]


def test_empty_edge_file_reports_zero_counts(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "empty +.txt").touch()
    (tmp_path / "in" / "full.txt").write_text("1,2\n2,3\n3,1\nu,v\n")
    path = str(tmp_path / "in")
    exact = triangle_reports.triangle_report(spark, path, f"{tmp_path}/a")
    estimates = triangle_reports.triangle_estimator_report(
        spark, path, f"{tmp_path}/b", 1, 1
    )
    assert sorted(exact.collect()) == [
        ("empty +.txt", 0, 0, 4, 1, 0),
        ("full.txt", 3, 1, 4, 1, 1),
    ]
    assert sorted(estimates.collect()) == [
        ("empty +.txt", 0, 1, 1, 0, 0),
        ("full.txt", 3, 1, 1, 1, 1),
    ]


def test_read_edges_uses_requested_partition_count(spark, tmp_path):
    (tmp_path / "in.txt").write_text("".join(f"{n},{n + 1}\n" for n in range(30)))
    edges, _ = read_edges(spark, f"{tmp_path}/in.txt", f"{tmp_path}/out", partitions=3)
    assert (edges.count(), len(edges.inputFiles())) == (30, 3)


def test_adjacency_blocks_partition_each_neighbor_list(spark, awkward_dir):
    expected = brute_force.build_adjacency_sets(brute_force.read_pairs(awkward_dir))
    actual = {}
    for vertex, _, neighbors in graphs.adjacency_blocks(
        spark, awkward_dir, 10
    ).collect():
        assert neighbors == sorted(neighbors) and len(neighbors) <= 20
        actual.setdefault(vertex, []).extend(neighbors)
    assert actual.keys() == expected.keys()
    assert all(
        sorted(actual[vertex]) == sorted(expected[vertex]) for vertex in expected
    )


def test_edge_groups_are_balanced_and_counted_exactly(spark, data_dir):
    pairs = brute_force.read_pairs(data_dir)
    edges = sorted(brute_force.compute_edge_supports(pairs))
    n_triangles = len(brute_force.triangles(pairs))
    assignments = graphs.partition_edges(spark, data_dir).collect()
    assert sorted((u, v) for u, v, _ in assignments) == edges

    groups = [
        [(u, v) for u, v, group in assignments if group == group_id]
        for group_id in range(4)
    ]
    triangles_per_group = [len(brute_force.triangles(group)) for group in groups]
    estimate = 16 * sum(triangles_per_group)
    assert all(
        abs(len(group) - len(edges) / 4) <= 3 * math.sqrt(len(edges))
        for group in groups
    )
    assert abs(estimate - n_triangles) <= 24 * math.sqrt(n_triangles)
    assert sorted(
        triangle_estimates.triangles_by_edge_group(spark, data_dir).collect()
    ) == [
        (group_id, len(groups[group_id]), triangles_per_group[group_id], estimate)
        for group_id in range(4)
    ]
    total = triangle_estimates.approx_triangles_edge_partitions(spark, data_dir)
    assert total.collect() == [(estimate,)]


def test_monochromatic_triangle_probability_is_one_over_colors_squared(spark):
    a, b, c = (
        random_color(F.lit(vertex), 4, 0, F.col("id")) for vertex in (0, 8191, 16382)
    )
    assert spark.range(160_000).filter((a == b) & (a == c)).count() == pytest.approx(
        10_000, abs=400
    )


def test_accuracy_sweep_is_within_error_bounds(spark, data_dir):
    pairs = brute_force.read_pairs(data_dir)
    exact = len(brute_force.triangles(pairs))
    rows = sorted(triangle_estimates.triangle_accuracy_sweep(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (1, 1, exact),
        (2, 5, exact),
        (4, 5, exact),
        (8, 5, exact),
    ]
    assert rows[0].node_color_estimate == rows[0].edge_group_estimate == exact
    for colors, _, _, by_color, by_group, color_error, group_error in rows:
        assert by_color % colors**2 == by_group % colors**2 == 0
        assert abs(by_color - exact) <= 3 * brute_force.compute_coloring_stddev_bound(
            pairs, colors
        )
        assert abs(by_group - exact) <= 6 * colors * math.sqrt(exact)
        assert color_error == ((by_color - exact) / exact if exact else None)
        assert group_error == ((by_group - exact) / exact if exact else None)


def test_accuracy_sweep_matches_standalone_estimators(spark, sample_dir):
    sweep = triangle_estimates.triangle_accuracy_sweep(
        spark, sample_dir, [3, 4], 1, seed=5
    )
    row = sweep.filter(F.col("colors") == 3).first()
    by_color = triangle_estimates.approx_triangles_node_colors(
        spark, sample_dir, 3, seed=5
    )
    by_group = triangle_estimates.approx_triangles_edge_partitions(
        spark, sample_dir, 3, seed=5
    )
    assert row.node_color_estimate == by_color.first().estimate
    assert row.edge_group_estimate == by_group.first().estimate


def test_standard_error_is_computed_from_sampled_triangles(spark, data_dir):
    edges = spark.read.parquet(f"{data_dir}/graph_edges.parquet").select("u", "v")
    sampled_edges = edges.filter(
        random_color(edges.u, 4, 0) == random_color(edges.v, 4, 0)
    ).collect()
    supports = brute_force.compute_edge_supports(sampled_edges).values()
    estimate = 16 * len(brute_force.triangles(sampled_edges))
    variance = 15 * estimate + 3 * 64 * sum(
        math.perm(support, 2) for support in supports
    )
    result = triangle_estimates.triangle_estimate_with_error(spark, data_dir)
    assert result.collect() == [(estimate, pytest.approx(math.sqrt(variance)))]


def test_standard_error_matches_stddev_across_random_colorings(spark, sample_dir):
    triangles = list(brute_force.triangles(brute_force.read_pairs(sample_dir)))
    vertices, vertex_indices = np.unique(triangles, return_inverse=True)
    colorings = np.random.default_rng(1).integers(4, size=(300, len(vertices)))
    estimates = [
        16 * np.sum(np.ptp(c[vertex_indices.reshape(-1, 3)], axis=1) == 0)
        for c in colorings
    ]
    result = triangle_estimates.triangle_estimate_with_error(spark, sample_dir).first()
    assert result.std_error == pytest.approx(np.std(estimates), rel=0.2)


def test_clique_coloring_matches_hand_computed_counts(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, "graph_edges", [(u, v, day(3)) for u, v in make_clique_edges(5)]
    )
    by_parity = triangle_estimates.triangles_by_color(spark, data_dir, 2, (1, 0))
    assert sorted(by_parity.collect()) == [(0, 3, 1, 4), (1, 1, 0, 4)]
    triples = triangle_counts.triangles_by_color_triple(spark, data_dir, 2, (1, 0))
    assert sorted(triples.collect()) == [(0, 0, 0, 1), (0, 0, 1, 6), (0, 1, 1, 3)]


def compute_mean_clustering_coefficient(pairs):
    triangles_per_vertex = Counter(itertools.chain(*brute_force.triangles(pairs)))
    coefficients = [
        triangles_per_vertex[vertex] / math.comb(len(neighbors), 2)
        for vertex, neighbors in brute_force.build_adjacency_sets(pairs).items()
        if len(neighbors) > 1
    ]
    return len(coefficients), statistics.fmean(coefficients) if coefficients else None


def test_average_clustering_is_within_tolerance(spark, data_dir, tiny_limits):
    n_vertices, mean = compute_mean_clustering_coefficient(
        brute_force.read_pairs(data_dir)
    )
    result = triangle_estimates.approx_average_clustering(spark, data_dir).collect()
    assert result == [(n_vertices, pytest.approx(mean, abs=0.01))]


def test_average_clustering_with_vertex_sampling_is_deterministic(spark, sample_dir):
    n_vertices, mean = compute_mean_clustering_coefficient(
        brute_force.read_pairs(sample_dir)
    )
    first_run, second_run = (
        triangle_estimates.approx_average_clustering(spark, sample_dir, 0.1).first()
        for _ in "12"
    )
    assert first_run == second_run == (n_vertices, pytest.approx(mean, abs=0.1))


@pytest.fixture
def edge_files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "clique.txt").write_text(
        "".join(f"{u},{v}\n{v},{u}\n" for u, v in make_clique_edges(60))
    )
    (input_dir / "a b+c%.txt").write_text(
        "\n".join(["007,+8", " 8 ,\t-0", "0,7", "7,7", "u,v"])
    )
    (input_dir / "junk.txt").write_text("\n".join(MALFORMED_EDGES), encoding="utf-8")
    return str(input_dir)


def test_read_edges_separates_valid_and_malformed_lines(spark, edge_files, tmp_path):
    edges, rejected = read_edges(spark, edge_files, str(tmp_path / "out"))
    small_file_edges = edges.filter(F.col("dataset") == "a b+c%.txt").select("u", "v")
    assert sorted(small_file_edges.collect()) == [(0, 7), (7, 7), (7, 8), (8, 0)]
    assert sorted(rejected.collect()) == sorted(
        [("a b+c%.txt", "u,v"), *[("junk.txt", line) for line in MALFORMED_EDGES]]
    )


def test_strict_mode_fails_before_writing_output(spark, edge_files, tmp_path):
    with pytest.raises(ValueError, match="malformed line"):
        read_edges(spark, edge_files, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
    edges, _ = read_edges(
        spark, f"{edge_files}/clique.txt", str(tmp_path / "out"), strict=True
    )
    assert edges.count() == 3540


@pytest.mark.parametrize("colors, repetitions, exact", [(4, 3, True), (1, 2, False)])
def test_triangle_report_is_exact_on_request_or_with_one_color(
    spark, edge_files, tmp_path, colors, repetitions, exact
):
    report = triangle_reports.triangle_report(
        spark, edge_files, str(tmp_path / "out"), colors, repetitions, exact
    )
    assert sorted(report.collect()) == [
        ("a b+c%.txt", 4, 1, colors, repetitions, 1),
        ("clique.txt", 3540, 0, colors, repetitions, math.comb(60, 3)),
        ("junk.txt", 0, len(MALFORMED_EDGES), colors, repetitions, 0),
    ]


@pytest.mark.parametrize("colors, repetitions", [(3, 4), (200, 6)])
def test_estimator_report_returns_median_of_all_runs(
    spark, edge_files, tmp_path, colors, repetitions
):
    estimates = []
    for run in range(1, repetitions + 1):
        color_counts = (
            spark.range(60).groupBy(random_color(F.col("id"), colors, 9, run)).count()
        )
        estimates.append(
            colors**2 * sum(math.comb(size, 3) for _, size in color_counts.collect())
        )
    report = triangle_reports.triangle_estimator_report(
        spark, edge_files, str(tmp_path / "out"), colors, repetitions, seed=9
    )
    rows = {row.dataset: row for row in report.collect()}
    exact = math.comb(60, 3)
    assert rows["clique.txt"].node_color_estimate == int(statistics.median(estimates))
    assert abs(
        rows["clique.txt"].edge_group_estimate - exact
    ) <= 6 * colors * math.sqrt(exact)
    assert rows["junk.txt"] == ("junk.txt", 0, colors, repetitions, 0, 0)


@pytest.mark.parametrize(
    "job",
    [triangle_reports.triangle_report, triangle_reports.triangle_estimator_report],
)
def test_reports_reject_invalid_arguments(spark, edge_files, tmp_path, job):
    for kwargs in ({"colors": 0}, {"repetitions": 0}):
        with pytest.raises(ValueError, match="at least 1"):
            job(spark, edge_files, str(tmp_path / "out"), **kwargs)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "missing"), str(tmp_path / "out"))


def test_timing_report_counts_are_exact_or_within_error_bounds(spark, data_dir):
    pairs = brute_force.read_pairs(data_dir)
    n_edges = sum(None not in pair for pair in pairs)
    total = len(brute_force.triangles(pairs))
    by_color, by_group, exact = triangle_reports.triangle_timing_report(
        spark, data_dir
    ).collect()
    assert exact[:4] == ("exact", 1, n_edges, total)
    assert by_color[:3] == ("node_colors", 5, n_edges)
    assert by_group[:3] == ("edge_groups", 1, n_edges)
    assert (
        abs(by_color.triangles - total)
        <= 3 * brute_force.compute_coloring_stddev_bound(pairs, 4) + 16
    )
    assert abs(by_group.triangles - total) <= 24 * math.sqrt(total) + 32
    assert min(row.mean_ms for row in (by_color, by_group, exact)) > 0


def test_timing_report_rejects_invalid_arguments(spark, awkward_dir):
    for name in ("colors", "repetitions", "partitions"):
        with pytest.raises(ValueError, match="at least 1"):
            triangle_reports.triangle_timing_report(spark, awkward_dir, **{name: 0})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        triangle_reports.triangle_timing_report(spark, f"{awkward_dir}/missing")
