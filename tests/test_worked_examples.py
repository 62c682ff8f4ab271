"""Test jobs on small inputs against hand-computed results."""

import itertools
import math

import pytest

from tallyspark.plans import frequencies, graphs, sketches, triangle_estimates, words
from tests.tables import day, append_rows, second


@pytest.fixture
def four_items(tmp_path):
    """Write items 1 to 4 with frequencies 12, 6, 4 and 3, and return the data directory.

    The sketch has a single hash row: bucket = item mod width, sign = (-1) ^ item.
    At width 1 the counter is -12 + 6 - 4 + 3 = -7, so the estimates are 7, -7, 7 and -7. At width 2
    the counters are 9 and -16, and the estimates are 16, 9, 16 and 9. Width 4 is exact.
    """
    items = [1] * 12 + [2] * 6 + [3] * 4 + [4] * 3
    append_rows(tmp_path, "sketch_hashes", [(0, 1, 0, 0, 0, 1, 0)])
    return append_rows(
        tmp_path, "stream_items", [(0, 1, second(0), item) for item in items]
    )


ERROR_AT_WIDTH_1 = (5 / 12 + 13 / 6 + 3 / 4 + 10 / 3) / 4
ERROR_AT_WIDTH_2 = (4 / 12 + 3 / 6 + 12 / 4 + 6 / 3) / 4


def test_skew_fit_recovers_zipf_exponent_of_one(spark, four_items):
    fit = frequencies.item_skew_fit(spark, four_items).first()
    assert tuple(fit) == pytest.approx((1, 4, 1.0, math.log(12), 1.0))


def test_sketch_errors_by_frequency_band(spark, four_items):
    rare, frequent = sorted(
        sketches.sketch_error_by_frequency(spark, four_items, 2).collect()
    )
    assert tuple(rare) == pytest.approx((1, 3, 7.0, 12.0, (3 / 6 + 12 / 4 + 6 / 3) / 3))
    assert tuple(frequent) == pytest.approx((10, 1, 4.0, 4.0, 4 / 12))


def test_sketch_tradeoffs(spark, four_items):
    sweep = sorted(
        sketches.sketch_tradeoff_sweep(spark, four_items, widths=[1, 2, 4]).collect()
    )
    assert list(map(tuple, sweep)) == [
        pytest.approx((1, 1, ERROR_AT_WIDTH_1, 205 / 625, 49 / 625)),
        pytest.approx((1, 2, ERROR_AT_WIDTH_2, 205 / 625, (81 + 256) / 625)),
        pytest.approx((1, 4, 0.0, 205 / 625, 205 / 625)),
    ]


def test_width_search_stops_when_error_target_is_met(spark, four_items):
    result = sketches.sketch_width_search(
        spark, four_items, target=1.5, widths=[1, 2, 4]
    )
    assert sorted(result.collect()) == [
        (1, pytest.approx(ERROR_AT_WIDTH_1), False),
        (2, pytest.approx(ERROR_AT_WIDTH_2), True),
    ]


def test_vocabulary_growth_over_three_days(spark, tmp_path):
    texts = [(3, "a bb a"), (4, "bb"), (4, None), (5, "a cccccc")]
    rows = [
        (n, "file", day(load_day), text) for n, (load_day, text) in enumerate(texts)
    ]
    growth = words.vocabulary_growth(spark, append_rows(tmp_path, "corpus_lines", rows))
    expected = [(day(3), 1, 2, 2, 1.5), (day(4), 2, 0, 2, 1.5), (day(5), 1, 1, 3, 3.0)]
    assert sorted(growth.collect()) == expected


def test_degree_distribution_of_triangle_with_leaf_vertex(spark, tmp_path):
    pairs = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 5)]
    data_dir = append_rows(tmp_path, "graph_edges", [(*pair, day(3)) for pair in pairs])
    distribution = graphs.degree_distribution(spark, data_dir)
    assert sorted(distribution.collect()) == [(1, 1, 4), (2, 2, 3), (3, 1, 1)]


def test_adaptive_estimate_halves_color_count_each_round(spark, tmp_path):
    # With color = vertex mod colors, the color class sizes are (2, 2, 1, ...) for 8 colors,
    # (3, 3, 2, 2) for 4 colors and (5, 5) for 2 colors.
    rows = [(*pair, day(3)) for pair in itertools.combinations(range(10), 2)]
    data_dir = append_rows(tmp_path, "graph_edges", rows)
    rounds = triangle_estimates.adaptive_triangle_estimate(
        spark, data_dir, 8, 3, (1, 0)
    )
    expected = [(2, 20, 20, 80, True), (4, 8, 2, 32, False), (8, 2, 0, 0, False)]
    assert sorted(rounds.collect()) == expected
