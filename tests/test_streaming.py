"""Streaming results must be independent of arrival order, batching, restarts and crashes."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.plans.triangle_estimates import approx_triangles_node_colors
from tallyspark.sources.upserts import item_frequencies_exactly_once
from tallyspark.streaming import counts, feeds, summaries, timeline, triangles
from tests import brute_force
from tests.tables import (
    assert_matches_sql,
    awkward_rows,
    day,
    append_rows,
    run_sql,
    second,
    to_sorted_rows,
)

BEFORE_COMMIT = "before commit"
IN_RANGE_ITEMS_SQL = "SELECT item FROM stream_items WHERE item BETWEEN 1 AND 1000000000"


@pytest.fixture
def run_with_interruptions(spark, tmp_path, crash_after_write):
    """Run a job over three randomly ordered batches, crashing after the n-th write of the second.

    For state-only jobs, ``BEFORE_COMMIT`` simulates a crash between the write and Spark's commit.
    """

    def run(job, table, crash_points):
        rows = random.Random(3).sample(
            awkward_rows()[table], len(awkward_rows()[table])
        )
        data_dir = append_rows(
            tmp_path / "data", "sketch_hashes", awkward_rows()["sketch_hashes"]
        )
        for batch_index in range(3):
            append_rows(data_dir, table, rows[batch_index::3])
            for crash_point in crash_points if batch_index == 1 else ():
                if crash_point == BEFORE_COMMIT:
                    job(spark, data_dir, work_dir=str(tmp_path / "state"))
                    for commit_file in tmp_path.glob("state/checkpoint/commits/*1*"):
                        commit_file.unlink()
                    continue
                with crash_after_write(crash_point):
                    job(spark, data_dir, work_dir=str(tmp_path / "state"))
            if batch_index != 1 or not crash_points:
                result_df = job(spark, data_dir, work_dir=str(tmp_path / "state"))
        return result_df

    return run


@pytest.mark.parametrize(
    "job, table, crash_points",
    [
        (counts.filter_range, "stream_items", []),
        (counts.range_length, "stream_items", [BEFORE_COMMIT]),
        (counts.largest_item, "stream_items", [BEFORE_COMMIT]),
        (counts.distinct_items, "stream_items", []),
        (counts.range_distinct_count, "stream_items", [BEFORE_COMMIT]),
        (counts.item_frequencies, "stream_items", [BEFORE_COMMIT]),
        (counts.stream_word_count, "corpus_lines", [BEFORE_COMMIT]),
        (timeline.batch_sizes, "stream_items", [1]),
        (timeline.stream_progress, "stream_items", [1, 2]),
        (timeline.stream_window_report, "stream_items", [1]),
        (summaries.count_sketch, "stream_items", [BEFORE_COMMIT]),
        (feeds.distinct_items_report, "stream_lines", [1, 2]),
        (feeds.live_feed_sketch, "stream_lines", [2]),
        (triangles.stream_triangle_count, "graph_edges", [1, BEFORE_COMMIT]),
    ],
)
def test_exact_results_survive_interruptions(
    run_with_interruptions, awkward_dir, job, table, crash_points
):
    assert_matches_sql(
        run_with_interruptions(job, table, crash_points), job, awkward_dir
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (counts.distinct_items, "stream_items"),
        (feeds.distinct_items_report, "stream_lines"),
        (triangles.stream_triangle_count, "graph_edges"),
    ],
)
def test_large_batch_code_paths(
    run_with_interruptions, awkward_dir, tiny_limits, job, table
):
    assert_matches_sql(run_with_interruptions(job, table, []), job, awkward_dir)


@pytest.mark.parametrize(
    "job, table, crash_points",
    [
        (summaries.estimate_second_moment, "stream_items", [BEFORE_COMMIT]),
        (summaries.approx_distinct_items, "stream_items", [1]),
        (summaries.stream_heavy_hitters, "stream_items", [1]),
        (triangles.stream_triangle_estimate, "graph_edges", [1, 2]),
    ],
)
def test_estimates_survive_interruptions(
    spark, run_with_interruptions, awkward_dir, job, table, crash_points
):
    resumed_df = run_with_interruptions(job, table, crash_points)
    assert sorted(resumed_df.collect()) == sorted(job(spark, awkward_dir).collect())


def test_counts_are_exactly_once_across_batches_and_crashes(
    run_with_interruptions, awkward_dir
):
    result_df = run_with_interruptions(
        item_frequencies_exactly_once, "stream_items", [1, 2, 3]
    )
    expected = run_sql(
        awkward_dir,
        """SELECT port, item, count(DISTINCT record_id), max(batch_time)
        FROM stream_items WHERE item IS NOT NULL GROUP BY port, item""",
    )
    assert to_sorted_rows(result_df.toArrow()) == to_sorted_rows(expected)


def test_late_file_with_old_mtime_is_processed(spark, tmp_path):
    work_dir = str(tmp_path / "state")
    data_dir = append_rows(tmp_path, "stream_items", [(1, 1, second(0), 5)])
    assert counts.filter_range(spark, data_dir, work_dir).count() == 1

    existing_files = set(tmp_path.glob("stream_items.parquet/*"))
    append_rows(tmp_path, "stream_items", [(2, 1, second(0), 6)])
    (late_file,) = set(tmp_path.glob("stream_items.parquet/*")) - existing_files
    one_year_ago = late_file.stat().st_mtime - 365 * 86_400
    os.utime(late_file, (one_year_ago, one_year_ago))
    assert counts.filter_range(spark, data_dir, work_dir).count() == 2


def test_job_preserves_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    counts.item_frequencies(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_second_moment_estimate_is_within_ten_percent(spark, data_dir):
    exact = Counter(run_sql(data_dir, IN_RANGE_ITEMS_SQL)["item"].to_pylist())
    n_in_range = exact.total()
    f2 = sum((freq / n_in_range) ** 2 for freq in exact.values())
    result = summaries.estimate_second_moment(spark, data_dir).collect()
    assert result == [(n_in_range, pytest.approx(f2, rel=0.1) if exact else None)]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT port, count(*), count(DISTINCT item),
            (SELECT count(DISTINCT item) FROM stream_items)
        FROM stream_items WHERE item IS NOT NULL GROUP BY port""",
    )
    assert sorted(summaries.approx_distinct_items(spark, data_dir).collect()) == [
        (
            port,
            n_items,
            pytest.approx(per_port, rel=0.05),
            pytest.approx(overall, rel=0.05),
        )
        for port, n_items, per_port, overall in to_sorted_rows(exact)
    ]


def assert_heavy_hitters(rows, data_dir, share):
    exact = Counter(run_sql(data_dir, IN_RANGE_ITEMS_SQL)["item"].to_pylist())
    threshold = share * exact.total()
    assert {item for item in exact if exact[item] >= threshold} <= {
        row.item for row in rows
    }
    for item, estimate, n_in_range in rows:
        assert n_in_range == exact.total()
        assert exact[item] >= 0.75 * threshold
        assert abs(exact[item] - estimate) <= 0.125 * threshold


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    assert_heavy_hitters(
        summaries.stream_heavy_hitters(spark, data_dir).collect(), data_dir, 0.002
    )


def test_finds_global_heavy_hitter_that_is_never_most_frequent_in_a_batch(
    spark, tmp_path
):
    work_dir = str(tmp_path / "state")
    for batch_index in range(1, 5):
        items = (
            [7] * 100
            + [10 * batch_index] * 101
            + [1000 * batch_index + n for n in range(799)]
        )
        data_dir = append_rows(
            tmp_path, "stream_items", [(0, 1, second(0), item) for item in items]
        )
        rows = summaries.stream_heavy_hitters(
            spark, data_dir, work_dir, share=0.1
        ).collect()
        assert_heavy_hitters(rows, data_dir, 0.1)
    assert [row.item for row in rows] == [7]
    # Storing all 3,200 distinct items with their counts would take 51 kB.
    state_df = spark.read.format("statestore").load(f"{work_dir}/checkpoint")
    assert len(state_df.first().value.buf) < 8_000


def test_stream_triangle_estimate_matches_batch_and_stores_few_edges(
    spark, data_dir, tmp_path
):
    edges = [edge for edge in brute_force.read_pairs(data_dir) if None not in edge]
    n_rows, estimate = triangles.stream_triangle_estimate(
        spark, data_dir, str(tmp_path)
    ).first()
    error = abs(estimate - len(brute_force.triangles(edges)))
    assert n_rows == len(edges)
    assert estimate == approx_triangles_node_colors(spark, data_dir).first().estimate
    assert error <= 6 * brute_force.compute_coloring_stddev_bound(edges, 4)
    assert spark.read.parquet(str(tmp_path / "edges")).count() <= 0.4 * len(edges)


@pytest.mark.parametrize("layout", ["single file", "partitioned"])
@pytest.mark.parametrize(
    "job, table, column",
    [
        (triangles.stream_triangle_count, "graph_edges", "load_date"),
        (timeline.batch_sizes, "stream_items", "port"),
        (summaries.approx_distinct_items, "stream_items", "port"),
        (feeds.distinct_items_report, "stream_lines", "port"),
    ],
)
def test_result_is_independent_of_layout(
    spark, awkward_dir, tmp_path, job, table, column, layout
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    path = tmp_path / f"{table}.parquet"
    if layout == "partitioned":
        pq.write_to_dataset(rows, path, partition_cols=[column])
    else:
        pq.write_table(rows, path)
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, awkward_dir).collect()
    )


@pytest.mark.parametrize(
    "job, change",
    [
        (summaries.estimate_second_moment, {"seed": 1}),
        (summaries.count_sketch, {"width": 7}),
        (counts.range_length, {"right": 5}),
        (triangles.stream_triangle_estimate, {"colors": 2}),
        (feeds.distinct_items_report, {"port": 1}),
    ],
)
def test_resume_rejects_changed_parameters(spark, awkward_dir, tmp_path, job, change):
    job(spark, awkward_dir, work_dir=str(tmp_path))
    with pytest.raises(ValueError, match="was started with"):
        job(spark, awkward_dir, work_dir=str(tmp_path), **change)
    with pytest.raises(ValueError, match="was started with"):
        timeline.batch_sizes(spark, awkward_dir, str(tmp_path))


def test_distinct_items_is_idempotent_on_replay_and_avoids_rescan(
    spark, tmp_path, work_done
):
    data_dir = append_rows(
        tmp_path, "stream_items", [(n, 1, second(0), n) for n in range(20_000)]
    )
    work_dir = tmp_path / "state"
    counts.distinct_items(spark, data_dir, str(work_dir))
    # Delete the commit file to simulate a crash right after the micro-batch was written.
    for commit_file in (work_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert counts.distinct_items(spark, data_dir, str(work_dir)).count() == 20_000

    append_rows(
        tmp_path, "stream_items", [(0, 1, second(1), 7)] * 500 + [(0, 1, second(1), -1)]
    )
    with work_done() as metrics:
        items_df = counts.distinct_items(spark, data_dir, str(work_dir))
    assert (metrics["read"] < 600, metrics["shuffled"], items_df.count()) == (
        True,
        2,
        20_001,
    )


def test_small_edge_batch_avoids_full_scan_of_stored_edges(spark, tmp_path, work_done):
    data_dir = append_rows(
        tmp_path, "graph_edges", [(n, n + 1, day(3)) for n in range(100_000)]
    )
    triangles.stream_triangle_count(spark, data_dir, str(tmp_path / "state"))
    append_rows(tmp_path, "graph_edges", [(500, 502, day(4))])
    with work_done() as metrics:
        daily_df = triangles.stream_triangle_count(
            spark, data_dir, str(tmp_path / "state")
        )
    assert sorted(daily_df.collect()) == [(day(3), 100_000, 0, 0), (day(4), 1, 1, 1)]
    assert (
        metrics["read"] < 50_000
        and metrics["shuffled"] < 100
        and metrics["written"] < 100
    )


def test_consume_until_ingests_whole_batches_then_stops(
    spark, tmp_path, crash_after_write
):
    def append_batches(batches):
        rows = [
            (0, 1, second(time), item)
            for time, items in batches.items()
            for item in items
        ]
        append_rows(tmp_path, "stream_items", rows)

    def consume():
        df = timeline.consume_until(
            spark, str(tmp_path), str(tmp_path / "state"), [4, 5, 10]
        )
        return to_sorted_rows(df.toArrow())

    append_batches({2: [1, 3, 2, -4], 1: [None], 0: [1, 1, 2, 9]})
    expected_reached = [
        (4, 1, second(0), 4, 3, 9, True),
        (5, 2, second(2), 8, 5, 9, True),
    ]
    assert consume() == [*expected_reached, (10, 2, second(2), 8, 5, 9, False)]

    append_batches({3: [1, 2, 50], 4: [99]})
    for n_writes in (1, 1, 2, 3):
        with crash_after_write(n_writes):
            consume()
    expected_reached.append((10, 3, second(3), 11, 6, 50, True))
    assert consume() == expected_reached

    append_batches({-1: [1000], 5: [2000]})
    assert consume() == expected_reached
    stored_df = spark.read.parquet(str(tmp_path / "state" / "counts"))
    assert stored_df.agg(F.max("item")).first()[0] == 50
    counts_df = timeline.read_threshold_counts(spark, str(tmp_path / "state"), 10)
    assert counts_df.agg(F.sum("freq")).first()[0] == 11
    counts_df = timeline.read_threshold_counts(spark, str(tmp_path / "state"), 5)
    assert dict(counts_df.collect()) == {1: 3, 2: 2, 3: 1, 9: 1, -4: 1}


def assert_ranges_within_bounds(result_df, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT port, range_id, count(*) AS n_items, left_end, right_end,
            count(*) FILTER (item BETWEEN left_end AND right_end) AS n_in_range
        FROM stream_items, item_ranges
        WHERE item IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = {}
    for row, (*key, left, right, n_in_range) in zip(
        sorted(result_df.collect()), to_sorted_rows(exact), strict=True
    ):
        assert list(row[:3]) == key and 0 <= row.est_in_range <= row.n_items
        assert abs(row.est_in_range - n_in_range) <= max(0.001 * row.n_items, 2)
        assert row.est_in_range == estimates.setdefault(
            (row.port, left, right), row.est_in_range
        )
        if left is None or right is None or left > right:
            assert row.est_in_range == 0


def test_range_estimates_are_within_error_bounds(spark, data_dir):
    assert_ranges_within_bounds(
        summaries.stream_range_estimates(spark, data_dir), data_dir
    )


def test_range_estimates_distinguish_large_adjacent_integers_after_crash(
    spark, tmp_path, crash_after_write
):
    append_rows(
        tmp_path, "item_ranges", [(n, 10**18 + n, 10**18 + n) for n in range(-1, 4)]
    )
    items = [(n, 1, second(0), 10**18 + n * n % 3) for n in range(60_000)]
    data_dir = append_rows(tmp_path, "stream_items", items)
    work_dir = f"{tmp_path}/state"
    with crash_after_write(1):
        summaries.stream_range_estimates(spark, data_dir, work_dir)
    append_rows(tmp_path, "stream_items", items[::3])
    result_df = summaries.stream_range_estimates(spark, data_dir, work_dir)
    assert_ranges_within_bounds(result_df, data_dir)
