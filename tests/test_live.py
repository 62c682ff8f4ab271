"""Tests that continuous, threshold-limited and long-running jobs read only the data they need."""

import math
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.count_sketch import SeededHashes
from tallyspark.streaming import (
    batch_log,
    counts,
    feeds,
    leaderboard,
    summaries,
    timeline,
)
from tests.tables import (
    assert_matches_sql,
    awkward_rows,
    append_rows,
    second,
    to_sorted_rows,
)


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize(
    "job",
    [
        counts.stream_length,
        counts.largest_item,
        counts.distinct_items,
        counts.range_distinct_count,
        counts.item_frequencies,
        summaries.count_sketch,
    ],
)
def test_follow_mode_matches_batch_result_after_restart(
    spark, tmp_path, awkward_dir, job
):
    rows = awkward_rows()["stream_items"]
    work_dir = str(tmp_path / "state")
    data_dir = append_rows(
        tmp_path / "data", "sketch_hashes", awkward_rows()["sketch_hashes"]
    )
    append_rows(data_dir, "stream_items", rows[0::3])
    commits_dir = Path(work_dir, "checkpoint", "commits")

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, data_dir, work_dir, idle_seconds=math.inf)
        try:
            wait_for(lambda: (commits_dir / "0").exists() or future.done())
            append_rows(data_dir, "stream_items", rows[1::3])
            wait_for(lambda: (commits_dir / "1").exists() or future.done())
            live_rows = sorted(job(spark, data_dir, work_dir, read_only=True).collect())
        finally:
            for query in spark.streams.active:
                query.stop()
        assert sorted(future.result().collect()) == live_rows

    append_rows(data_dir, "stream_items", rows[2::3])
    assert_matches_sql(job(spark, data_dir, work_dir, idle_seconds=0), job, awkward_dir)


def test_follow_mode_handles_empty_table(spark, tmp_path):
    (tmp_path / "stream_items.parquet").mkdir()
    assert counts.stream_length(spark, str(tmp_path), idle_seconds=0).collect() == [
        (0,)
    ]
    assert counts.item_frequencies(spark, str(tmp_path), idle_seconds=0).collect() == []


@pytest.mark.parametrize(
    "job, n_read", [(counts.item_frequencies, 50), (counts.distinct_item_count, 1)]
)
def test_result_reads_only_latest_state(
    spark, tmp_path, monkeypatch, work_done, job, n_read
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.streaming.stateStore.minDeltasForSnapshot", "3")
    for _ in range(8):
        data_dir = append_rows(
            tmp_path, "stream_items", [(n, 1, second(0), n) for n in range(1, 51)]
        )
    open_stream = counts.open_stream
    monkeypatch.setattr(
        counts, "open_stream", lambda *args: open_stream(*args, batch_bytes=1)
    )
    result_df = job(session, data_dir, str(tmp_path / "state"))

    # A state snapshot covers the first batches, so their changelogs are no longer needed.
    early_changelogs = list(tmp_path.glob("state/checkpoint/state/0/0/[1-3].changelog"))
    assert len(early_changelogs) == 3
    for changelog in early_changelogs:
        changelog.write_bytes(b"made unreadable for the test")
    with work_done() as metrics:
        rows = sorted(result_df.collect())
    assert rows == ([(n, 8) for n in range(1, 51)] if n_read > 1 else [(50,)])
    assert metrics["read"] == n_read


def corrupt_data_pages(path):
    """Corrupt a Parquet file's data pages so that row reads fail, leaving the footer intact."""
    content = path.read_bytes()
    data_size = len(content) - 12 - pq.read_metadata(path).serialized_size
    path.write_bytes(content[:4] + b"\xff" * data_size + content[4 + data_size :])


@pytest.mark.parametrize("table", ["stream_items", "stream_lines"])
def test_low_threshold_skips_unneeded_files(spark, tmp_path, table):
    data_dir = tmp_path / "a b+c%20"
    item_type = int if table == "stream_items" else str
    # Each file spans two seconds, with 10 items and 15 nulls per second. Files arrive latest first.
    for file_index in reversed(range(20)):
        existing_files = set(data_dir.glob("*/*"))
        times = [2 * file_index + n % 2 for n in range(50)]
        rows = [
            (0, 1, second(t), item_type(t) if n < 20 else None)
            for n, t in enumerate(times)
        ]
        append_rows(data_dir, table, rows)
        if file_index >= 6:
            corrupt_data_pages(*set(data_dir.glob("*/*")) - existing_files)

    if table == "stream_items":
        report_df = timeline.consume_until(spark, str(data_dir), thresholds=[5, 45])
        expected = [
            (5, 1, second(0), 10, 1, 0, True),
            (45, 5, second(4), 50, 5, 4, True),
        ]
        assert to_sorted_rows(report_df.toArrow()) == expected
    else:
        report_df = feeds.distinct_items_report(spark, str(data_dir), threshold=45)
        assert report_df.collect() == [(1, 50, 75, 5, 4)]


@pytest.mark.parametrize("layout", ["row groups", "96-bit times", "partitioned"])
def test_threshold_can_be_raised_or_lowered_for_any_layout(
    spark, awkward_dir, tmp_path, layout
):
    rows = pq.read_table(f"{awkward_dir}/stream_lines.parquet").sort_by("batch_time")
    path = tmp_path / "stream_lines.parquet"
    if layout == "partitioned":
        pq.write_to_dataset(rows, path, partition_cols=["port"])
    else:
        use_int96 = layout == "96-bit times"
        pq.write_table(
            rows, path, row_group_size=500, use_deprecated_int96_timestamps=use_int96
        )
    parsed = feeds.classify_lines(
        spark.read.parquet(f"{awkward_dir}/stream_lines.parquet"), False
    )
    parsed = sorted(
        parsed.select("batch_time", "port", "item").collect(), key=lambda row: row[0]
    )
    times = [row.batch_time for row in parsed if row.item is not None]

    for threshold in (700, 3000, 1500, 10**6):
        cutoff_time = (
            times[threshold - 1] if threshold <= len(times) else parsed[-1].batch_time
        )
        options = {"work_dir": f"{tmp_path}/state", "threshold": threshold}
        consumed_df = feeds.consume_feed(spark, str(tmp_path), **options)
        assert {row[:2]: row.freq for row in consumed_df.collect()} == Counter(
            row[1:] for row in parsed if row.batch_time <= cutoff_time
        )


def test_long_feed_resumes_from_snapshot(
    spark, tmp_path, monkeypatch, crash_after_write
):
    monkeypatch.setattr(batch_log, "PARTS_PER_SNAPSHOT", 3)
    feed_dir = tmp_path / "feed"
    work_dir = str(tmp_path / "state")
    feed_dir.mkdir()

    def consume(n_files, threshold=None):
        # Files larger than threshold / 8 bytes are ingested one per micro-batch.
        for i in range(len(list(feed_dir.iterdir())), n_files):
            (feed_dir / f"{i:02}.txt").write_text(f"{' ' * 200}7\n{100 + i}\nping\n")
        return feeds.consume_feed(
            spark, str(feed_dir), "text", 9, work_dir, threshold or 1000
        )

    consume(9)
    for n_writes in (2, 3):
        with crash_after_write(n_writes):
            consume(10)
    consume(11)
    # The first nine batches were compacted into a snapshot, so their files are no longer needed.
    for compacted_file in [*Path(work_dir).glob("batches/entry=[0-8]/part-*")]:
        compacted_file.write_bytes(b"made unreadable for the test")
    result_df = consume(12)
    assert len({Path(file).parent.parent for file in result_df.inputFiles()}) == 4
    assert sorted(result_df.fillna(0).collect()) == [
        *[(9, 0, 12), (9, 7, 12)],
        *[(9, 100 + i, 1) for i in range(12)],
    ]
    assert feeds.read_quarantine(spark, work_dir).collect() == [(9, "ping", 12)]
    sizes_df = feeds.read_batch_sizes(spark, work_dir).select("batch_id", "n_items")
    assert sorted(sizes_df.collect()) == [(batch_id, 2) for batch_id in range(12)]
    assert consume(12, threshold=9).agg(F.count("item")).first()[0] == 1 + 5


def test_sketch_quarantine_excludes_failed_attempts(spark, tmp_path, crash_after_write):
    append_rows(
        tmp_path, "stream_lines", [(1, 7, second(0), "5"), (2, 8, second(1), "ping")]
    )
    options = {
        "hashes": SeededHashes(depth=1, width=1),
        "work_dir": f"{tmp_path}/state",
    }
    with crash_after_write(2):
        feeds.live_feed_sketch(spark, str(tmp_path), **options)
    assert feeds.read_quarantine(spark, options["work_dir"]).collect() == []
    feeds.live_feed_sketch(spark, str(tmp_path), **options)
    assert feeds.read_quarantine(spark, options["work_dir"]).collect() == [
        (8, "ping", 1)
    ]


def compute_expected_history(rows, k, left, right):
    intervals = []
    for port in {row[1] for row in rows}:
        events, freqs, active = (
            [row[2:] for row in rows if row[1] == port],
            Counter(),
            {},
        )
        for now in sorted({ts for ts, _ in events}):
            freqs.update(
                x for ts, x in events if ts == now and x and left <= x <= right
            )
            top_k = sorted(freqs, key=lambda item: (-freqs[item], item))[:k]
            intervals += [
                (port, x, *active.pop(x), now) for x in list(active) if x not in top_k
            ]
            active |= {item: (now, freqs[item]) for item in top_k if item not in active}
        intervals += [(port, item, *entry, None) for item, entry in active.items()]
    return sorted(intervals, key=lambda interval: interval[:3])


def test_top_k_history_handles_late_rows_and_crashes(
    spark, tmp_path, monkeypatch, crash_after_write
):
    monkeypatch.setattr(leaderboard, "MICROS_PER_REPLAY", 7 * 10**6)
    monkeypatch.setattr(batch_log, "PARTS_PER_SNAPSHOT", 2)
    rng, rows, work_dir = random.Random(2), [], str(tmp_path / "state")

    def run_job():
        return leaderboard.live_top_k_history(
            spark, str(tmp_path), 1, 9, 3, work_dir=work_dir
        )

    for batch_index, times in enumerate(
        [range(20), range(20, 40), range(0), range(13, 60)]
    ):
        items = [None, *range(11), *range(1, 4 * batch_index)]
        new_rows = [
            (0, n % 2, second(t), rng.choice(items)) for t in times for n in range(5)
        ]
        rows += new_rows
        append_rows(tmp_path, "stream_items", new_rows)
        if batch_index == 3:
            monkeypatch.setattr(leaderboard, "MAX_BROADCAST_ITEMS", 0)
            with crash_after_write(4):
                run_job()
        assert to_sorted_rows(run_job().toArrow()) == compute_expected_history(
            rows, 3, 1, 9
        )

    snapshot = leaderboard.read_snapshot(spark, work_dir)
    port_items = [item for _, port, _, item in rows if port == 1 and item is not None]
    expected_freqs = Counter(item for item in port_items if 1 <= item <= 9)
    expected_top_k = sorted(
        expected_freqs, key=lambda item: (-expected_freqs[item], item)
    )[:3]
    lengths, frequencies, top_items = (
        df.filter("port = 1").collect() for df in snapshot[:3]
    )
    assert lengths == [(1, len(port_items), expected_freqs.total())]
    assert {row.item: row.freq for row in frequencies} == expected_freqs
    assert {row.place: row.item for row in top_items} == dict(
        enumerate(expected_top_k, 1)
    )


def test_leaderboard_on_line_feed_stops_at_threshold_in_follow_mode(spark, tmp_path):
    lines = [
        (0, 1, second(n // 2), str(x)) for n, x in enumerate([5, "x", 6, 6, 5, 5, 7, 7])
    ]
    options = ["--source-format", "capture", "--follow", "--threshold", "4"]
    source = append_rows(tmp_path, "stream_lines", lines)
    leaderboard.main(["1", "9", "1", source, f"{tmp_path}/out", *options])
    history_df = spark.read.parquet(f"{tmp_path}/out/history")
    assert to_sorted_rows(history_df.toArrow()) == [
        (1, 5, second(0), 1, second(1)),
        (1, 5, second(2), 3, None),
        (1, 6, second(1), 2, second(2)),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/lengths").collect() == [(1, 5, 5)]
