"""Tests for the accuracy of randomized sketches and for merging and querying stored sketches."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.count_sketch import (
    PolynomialHashes,
    SeededHashes,
    build_sketch,
    add_frequency_estimates,
)
from tallyspark.plans import frequencies, sketches
from tests.tables import assert_matches_sql, append_rows, run_sql, second

ITEMS_SQL = "SELECT port, batch_time, item FROM stream_items WHERE item IS NOT NULL"


def test_estimates_are_unbiased_and_improve_with_width(spark):
    df = spark.range(1, 5001).select(
        F.col("id").alias("item"), F.ceil(5000 / F.col("id"))
    )
    df = df.toDF("item", "freq")
    error = F.col("est_freq") - F.col("freq")
    mean_errors = []
    for width in (64, 1024, 2**20):
        hashes = SeededHashes(5, width)
        estimates_df = add_frequency_estimates(
            df, build_sketch(df, hashes, weight=F.col("freq")), hashes
        )
        bias, mean_error = estimates_df.agg(F.avg(error), F.avg(F.abs(error))).first()
        assert abs(bias) <= mean_error / 10
        mean_errors.append(mean_error)
    assert mean_errors[0] > 5 * mean_errors[1] > mean_errors[2] == 0


def test_join_size_estimates_are_within_tolerance_for_all_port_pairs(spark, data_dir):
    freqs_by_port = defaultdict(Counter)
    for row in run_sql(data_dir, ITEMS_SQL).to_pylist():
        freqs_by_port[row["port"]][row["item"]] += 1
    rows = sorted(sketches.sketch_join_size(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(freqs_by_port), 2)
    )
    for port_a, port_b, n_a, n_b, estimate in rows:
        a, b = freqs_by_port[port_a], freqs_by_port[port_b]
        exact = sum(a[item] * b[item] for item in a)
        assert (n_a, n_b) == (a.total(), b.total())
        assert abs(estimate - exact) <= 0.08 * math.hypot(*a.values()) * math.hypot(
            *b.values()
        )


def test_join_size_estimates_with_200_ports(spark, tmp_path):
    rows = [
        (0, port, second(0), port % 2) for port in range(1, 201) for _ in range(port)
    ]
    result_df = sketches.sketch_join_size(
        spark, append_rows(tmp_path, "stream_items", rows)
    )
    pairs = itertools.combinations(range(1, 201), 2)
    assert sorted(result_df.collect()) == [
        (a, b, a, b, a * b * (a % 2 == b % 2)) for a, b in pairs
    ]


def test_heavy_changes_include_all_large_deltas_and_exclude_small_ones(spark, data_dir):
    deltas = Counter()
    for row in run_sql(data_dir, ITEMS_SQL).to_pylist():
        deltas[row["item"]] += 1 if row["batch_time"] >= sketches.SPLIT_TIME else -1
    l2_norm = math.hypot(*deltas.values())
    rows = sketches.sketch_heavy_changes(spark, data_dir).collect()
    assert len(rows) == len(dict(rows))
    assert {item for item in deltas if abs(deltas[item]) >= 0.1 * l2_norm} <= dict(
        rows
    ).keys()
    for item, estimate in rows:
        assert abs(deltas[item]) >= 0.05 * l2_norm
        assert abs(estimate - deltas[item]) <= 0.025 * l2_norm


def test_equal_periods_have_no_heavy_changes(spark, tmp_path):
    rows = [(n, 1, second(1799 + n % 2), n // 2) for n in range(20)]
    assert sketches.sketch_heavy_changes(
        spark, append_rows(tmp_path, "stream_items", rows)
    ).isEmpty()


def test_merge_is_period_independent_and_rejects_mismatched_sketches(
    spark, awkward_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    merged_df = sketches.sketch_merge(spark, awkward_dir, store_dir, period="1 hour")
    assert_matches_sql(merged_df, sketches.sketch_merge, awkward_dir)

    stored_df = spark.read.parquet(store_dir)
    period_starts = (
        stored_df.select(F.unix_seconds("period_start")).distinct().collect()
    )
    assert sorted(period_starts) == [
        (second(3600 * hour).timestamp(),) for hour in (-2, 0, 1, 25)
    ]
    for param in ("width", "depth", "a", "s0"):
        mismatched_df = stored_df.withColumn(param, F.col(param) + 1)
        with pytest.raises(ValueError, match="cannot merge"):
            sketches.merge_sketches(stored_df.unionByName(mismatched_df))


def test_lookups_need_only_the_stored_sketch(spark, awkward_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    sketches.estimate_frequencies(
        spark, awkward_dir, store_dir, width=2**20, left=-5, right=3
    )
    exact = Counter(run_sql(awkward_dir, ITEMS_SQL)["item"].to_pylist())
    lookups_df = spark.createDataFrame([(-5,), (-4,), (3,), (4,), (None,)], "item long")
    estimates = dict(sketches.query_stored_sketch(lookups_df, store_dir).collect())
    assert estimates == {-5: exact[-5], -4: 0, 3: exact[3], 4: None, None: None}


def test_learned_heavy_hitters_are_stored_and_reused_on_new_data(
    spark, awkward_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    sketches.learned_sketch_frequencies(spark, awkward_dir, store_dir, k=1)
    new_df = spark.createDataFrame([(2,), (2,), (2,), (99,), (None,)], "item long")
    coefficients_df = spark.read.parquet(f"{awkward_dir}/sketch_hashes.parquet")
    hashes = PolynomialHashes.from_table(coefficients_df, width=1)
    estimates_df = sketches.estimate_excluding_heavy_hitters(
        new_df, spark.read.parquet(store_dir), hashes
    )
    assert sorted(estimates_df.collect()) == [(2, True, 3, 3.0), (99, False, 1, 1.0)]


@pytest.mark.parametrize(
    "job", [frequencies.range_statistics, sketches.estimate_frequencies]
)
def test_large_input_code_paths_match_sql(spark, awkward_dir, tiny_limits, job):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


@pytest.mark.parametrize("depth, width", [(0, 8), (3, 0)])
def test_sketch_rejects_zero_depth_or_width(depth, width):
    with pytest.raises(ValueError, match="at least 1"):
        SeededHashes(depth, width)
