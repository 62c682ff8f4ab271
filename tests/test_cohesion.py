"""Compare the iterative graph jobs with pure Python reference implementations."""

import itertools
import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.components import ENDPOINT_COLUMNS, connected_components
from tallyspark.operators.pieces import partition_graph
from tallyspark.plans import cohesion
from tests import brute_force
from tests.tables import day, append_rows


def core(pairs, k=6):
    graph = subgraph = brute_force.build_adjacency_sets(pairs)
    while low_degree := {vertex for vertex in subgraph if len(subgraph[vertex]) < k}:
        subgraph = {
            vertex: subgraph[vertex] - low_degree
            for vertex in subgraph.keys() - low_degree
        }
    return [(vertex, len(graph[vertex]), len(subgraph[vertex])) for vertex in subgraph]


def truss(pairs, k=5):
    supports = brute_force.compute_edge_supports(pairs)
    while min(supports.values(), default=k) < k - 2:
        supports = brute_force.compute_edge_supports(
            edge for edge in supports if supports[edge] >= k - 2
        )
    return [(*edge, support) for edge, support in supports.items()]


def component_sizes(pairs):
    edges = brute_force.compute_edge_supports(pairs)
    triangles = brute_force.triangles(pairs)
    return [
        (
            min(c),
            len(c),
            sum(u in c for u, _ in edges),
            sum(u in c for u, _, _ in triangles),
        )
        for c in brute_force.find_connected_components(pairs)
    ]


def communities(pairs):
    supports = brute_force.compute_edge_supports(pairs)
    edge_pairs = [
        ((u, v), (x, w)) for u, v, w in brute_force.triangles(pairs) for x in (u, v)
    ]
    return [
        (
            *min(c),
            len(set(itertools.chain(*c))),
            len(c),
            sum(supports[edge] for edge in c) // 3,
        )
        for c in brute_force.find_connected_components(edge_pairs)
    ]


CASES = [
    (cohesion.k_core, core),
    (cohesion.k_truss, truss),
    (cohesion.component_triangles, component_sizes),
    (cohesion.triangle_communities, communities),
]


@pytest.mark.parametrize("job, expected", CASES)
def test_job_matches_brute_force(spark, data_dir, job, expected):
    pairs = brute_force.read_pairs(data_dir)
    assert sorted(job(spark, data_dir).collect()) == sorted(expected(pairs))


@pytest.mark.parametrize("job, expected", CASES)
def test_large_graph_code_paths_match_brute_force(
    spark, awkward_dir, tiny_limits, job, expected
):
    pairs = brute_force.read_pairs(awkward_dir)
    assert sorted(job(spark, awkward_dir).collect()) == sorted(expected(pairs))


def test_peeling_with_broadcast_disabled(spark, awkward_dir, tiny_limits, monkeypatch):
    monkeypatch.setattr(cohesion, "MAX_BROADCAST_ROWS", 0)
    pairs = brute_force.read_pairs(awkward_dir)
    assert sorted(cohesion.k_truss(spark, awkward_dir).collect()) == sorted(
        truss(pairs)
    )


def test_peeling_cascades_removals_until_convergence(spark, tmp_path):
    pairs = [(0, 1), (1, 2), (2, 0), *[(n, n + 1) for n in range(2, 40)]]
    data_dir = append_rows(tmp_path, "graph_edges", [(u, v, day(3)) for u, v in pairs])
    core_df = cohesion.k_core(spark, data_dir, k=2)
    assert sorted(core_df.collect()) == [(0, 2, 2), (1, 2, 2), (2, 3, 2)]


@pytest.mark.parametrize("k, reach", [(2, 1), (6, 5)])
def test_long_chain_converges_in_few_rounds(
    spark, sample_dir, tmp_path, monkeypatch, k, reach
):
    pairs = brute_force.read_pairs(sample_dir)
    chain = [vertex for vertex, _, _ in core(pairs)[:reach]] + [
        2**40 + n for n in range(2000)
    ]
    pairs += [
        (u, v) for step in range(1, reach + 1) for u, v in zip(chain, chain[step:])
    ]
    data_dir = append_rows(tmp_path, "graph_edges", [(u, v, day(3)) for u, v in pairs])
    supports_spy = Mock(wraps=cohesion.count_supports)
    monkeypatch.setattr(cohesion, "count_supports", supports_spy)
    assert sorted(cohesion.k_core(spark, data_dir, k).collect()) == sorted(
        core(pairs, k)
    )
    assert supports_spy.call_count < 2 * cohesion.ROUNDS_PER_CASCADE


def test_chain_larger_than_one_partition_converges_in_few_rounds(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohesion, "ROWS_PER_PIECE", 1_000)
    chain = [2, *random.Random(1).sample(range(3, 10**12), 20_000)]
    pairs = [(0, 1), (1, 2), (2, 0), *itertools.pairwise(chain)]
    data_dir = append_rows(tmp_path, "graph_edges", [(u, v, day(3)) for u, v in pairs])
    supports_spy = Mock(wraps=cohesion.count_supports)
    monkeypatch.setattr(cohesion, "count_supports", supports_spy)
    core_df = cohesion.k_core(spark, data_dir, k=2)
    assert sorted(core_df.collect()) == [(0, 2, 2), (1, 2, 2), (2, 3, 2)]
    assert supports_spy.call_count < 2 * cohesion.ROUNDS_PER_CASCADE


def test_removals_propagate_across_partitions_in_band_with_excess_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohesion, "ROWS_PER_PIECE", 8_000)
    band = [*range(5), *random.Random(1).sample(range(10, 2**62), 3_000)]
    pairs = list(itertools.combinations(range(8), 2))
    pairs += [pair for step in range(1, 6) for pair in zip(band, band[step:])]
    data_dir = append_rows(tmp_path, "graph_edges", [(u, v, day(3)) for u, v in pairs])
    supports_spy = Mock(wraps=cohesion.count_supports)
    relay_spy = Mock(wraps=cohesion.relay)
    monkeypatch.setattr(cohesion, "count_supports", supports_spy)
    monkeypatch.setattr(cohesion, "relay", relay_spy)
    assert sorted(cohesion.k_core(spark, data_dir).collect()) == sorted(core(pairs))
    assert (
        relay_spy.call_count == 1
        and supports_spy.call_count < 2 * cohesion.ROUNDS_PER_CASCADE
    )


def test_k_truss_with_cross_partition_propagation_matches_brute_force(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohesion, "ROUNDS_PER_CASCADE", 1)
    monkeypatch.setattr(cohesion, "ROWS_PER_PIECE", 1_500)
    rng = random.Random(3)
    pairs = [
        (u, u + step) for u in range(300) for step in range(1, 9) if rng.random() < 0.75
    ]
    data_dir = append_rows(tmp_path, "graph_edges", [(u, v, day(3)) for u, v in pairs])
    relay_spy = Mock(wraps=cohesion.relay)
    monkeypatch.setattr(cohesion, "relay", relay_spy)
    expected = truss(pairs, 6)
    assert sorted(cohesion.k_truss(spark, data_dir, 6).collect()) == sorted(expected)
    assert relay_spy.called and expected


def test_graph_partitions_are_bounded_and_cut_few_path_edges(spark):
    path = random.Random(2).sample(range(2**62), 2_000)
    star = [(-1, -leaf) for leaf in range(2, 600)]
    edges = [*itertools.pairwise(path), *star]
    arcs = [(*endpoints, 1) for edge in edges for endpoints in (edge, edge[::-1])]
    arcs_df = spark.createDataFrame(arcs, "u long, v long, weight long")
    rows = partition_graph(arcs_df, 200).collect()
    partition_ids = dict(rows)
    assert len(rows) == len(partition_ids) and partition_ids.keys() == {
        u for u, _, _ in arcs
    }
    assert max(Counter(partition_ids.values()).values()) <= 200
    assert (
        sum(partition_ids[u] != partition_ids[v] for u, v in itertools.pairwise(path))
        < 50
    )
    assert partition_graph(arcs_df.limit(0), 200).collect() == []


def test_partitioned_cascades_match_brute_force(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(cohesion, "ROUNDS_PER_CASCADE", 1)
    monkeypatch.setattr(cohesion, "ROWS_PER_PIECE", 200)
    pairs = brute_force.read_pairs(awkward_dir)
    assert sorted(cohesion.k_truss(spark, awkward_dir).collect()) == sorted(
        truss(pairs)
    )


def test_connected_components_of_long_paths_and_star_across_partitions(
    spark, tiny_limits
):
    pairs = [(n, n + 1) for n in range(3000) if n != 999] + [
        (-1, -n) for n in range(2, 500)
    ]
    random.Random(1).shuffle(pairs)
    edges_df = spark.createDataFrame(pairs, "u long, v long")
    labels_df = connected_components(edges_df, ENDPOINT_COLUMNS)
    components_df = labels_df.groupBy("root_u").agg(F.sort_array(F.collect_list("u")))
    expected = sorted(
        sorted(component) for component in brute_force.find_connected_components(pairs)
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == expected


def test_communities_colocate_triangles_by_vertex_for_contraction(
    spark, tmp_path, tiny_limits, monkeypatch
):
    components_spy = Mock(wraps=connected_components)
    monkeypatch.setattr(cohesion, "connected_components", components_spy)
    clique = [(u, v, day(3)) for u, v in itertools.combinations(range(12), 2)]
    result_df = cohesion.triangle_communities(
        spark, append_rows(tmp_path, "graph_edges", clique)
    )
    assert result_df.collect() == [(0, 1, 12, 66, 220)]
    assignments_df = (
        components_spy.call_args.args[0].select("u", F.spark_partition_id()).distinct()
    )
    assert assignments_df.count() == 10


def test_large_peeling_round_counts_only_removed_triangles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohesion, "MAX_BROADCAST_ROWS", 20)
    pairs = list(itertools.combinations(range(30), 2))
    pairs += [
        (vertex, apex)
        for apex in range(100, 200)
        for vertex in (apex % 30, (apex + 1) % 30)
    ]
    data_dir = append_rows(tmp_path, "graph_edges", [(u, v, day(3)) for u, v in pairs])
    supports_spy = Mock(wraps=cohesion.count_supports)
    monkeypatch.setattr(cohesion, "count_supports", supports_spy)
    assert sorted(cohesion.k_truss(spark, data_dir).collect()) == sorted(truss(pairs))
    assert [call.args[0].count() for call in supports_spy.call_args_list] == [
        4_160,
        100,
        0,
    ]
