"""Tests for raw feed ingestion: quarantine, stop conditions and sketch reports."""

import logging
import math
import statistics
import threading
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyspark.operators.count_sketch import SeededHashes, build_sketch
from tallyspark.streaming import feeds
from tests.tables import (
    MALFORMED_ITEMS,
    MAX_LONG,
    MIN_LONG,
    append_rows,
    run_sql,
    second,
)

PARSED_ITEMS_SQL = r"""
SELECT port,
    CASE WHEN regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*') THEN try_cast(line AS BIGINT) END
FROM stream_lines
"""


def test_every_input_line_is_parsed_or_quarantined(spark, tmp_path):
    valid = {
        "007": 7,
        " +7\t": 7,
        "-0": 0,
        str(MIN_LONG): MIN_LONG,
        f"{MAX_LONG:0400}": MAX_LONG,
    }
    malformed = [None, *MALFORMED_ITEMS]
    rows = [(n, 1, second(n), line) for n, line in enumerate([*valid, *malformed])]
    work_dir = str(tmp_path / "state")
    for batch in (rows, rows, []):
        items_df = feeds.read_item_stream(
            spark, append_rows(tmp_path, "stream_lines", batch), work_dir
        )

    parsed_rows = items_df.select("record_id", "item").collect()
    rejected_df = spark.read.parquet(f"{work_dir}/lines").filter(
        F.col("status") == "rejected"
    )
    assert sorted(parsed_rows) == sorted(2 * list(enumerate(valid.values())))
    assert Counter(row.line for row in rejected_df.collect()) == Counter(2 * malformed)


@pytest.mark.parametrize("job", [feeds.read_item_stream, feeds.distinct_items_report])
def test_strict_mode_fails_on_malformed_line(spark, tmp_path, job):
    data_dir = append_rows(tmp_path, "stream_lines", [(1, 1, second(0), "5")])
    assert job(spark, data_dir, strict=True).count() == 1
    append_rows(tmp_path, "stream_lines", [(2, 1, second(0), None)])
    with pytest.raises(StreamingQueryException, match="malformed line on port 1"):
        job(spark, data_dir, strict=True)


def test_port_filter_applies_to_report_quarantine_and_batch_log(
    spark, tmp_path, caplog
):
    lines = [
        (1, "5"),
        (1, "05"),
        (1, "-3"),
        (1, "ping"),
        (1, "ping"),
        (2, "99"),
        (2, "pong"),
    ]
    rows = [(n, port, second(0), line) for n, (port, line) in enumerate(lines)]
    data_dir = append_rows(tmp_path, "stream_lines", rows)
    work_dir = str(tmp_path / "state")
    with caplog.at_level(logging.INFO, feeds.logger.name):
        report_df = feeds.distinct_items_report(
            spark, data_dir, port=1, work_dir=work_dir
        )
    counts_df = spark.read.parquet(f"{work_dir}/counts")
    rejected_df = counts_df.filter(F.col("status") == "rejected").select(
        "port", "line", "freq"
    )
    assert report_df.collect() == [(1, 3, 2, 2, 5)]
    assert rejected_df.collect() == [(1, "ping", 2)]
    assert "Batch 0 of port 1 at 2025-03-04 15:45:00 has 3 items" in caplog.messages
    log_df = spark.read.parquet(f"{work_dir}/batches").select(
        "port", "batch_time", "n_items"
    )
    assert log_df.toArrow().to_pylist() == [
        {"port": 1, "batch_time": second(0), "n_items": 3}
    ]


def test_live_feed_stops_at_threshold_and_can_resume(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def write_feed_file(name, items):
        (tmp_path / name).write_text("".join(f"{item}\n" for item in items))
        (tmp_path / name).rename(feed_dir / name)

    def run_report(threshold, idle_seconds):
        options = {
            "source_format": "text",
            "port": 9,
            "work_dir": str(tmp_path / "state"),
        }
        return feeds.live_stream_report(
            spark, str(feed_dir), threshold, idle_seconds, **options
        )

    assert run_report(5, idle_seconds=0).collect() == []
    write_feed_file("first", [1, 1, 2, 9])
    threading.Timer(3, write_feed_file, ["second", [1, 3, 2, -4]]).start()
    assert run_report(5, idle_seconds=60).collect() == [(9, 8, 0, 5, 9, True)]
    write_feed_file("third", [1, 2, 1, 70])
    assert run_report(5, idle_seconds=60).collect() == [(9, 8, 0, 5, 9, True)]
    assert run_report(100, idle_seconds=0).collect() == [(9, 12, 0, 6, 70, False)]
    assert spark.streams.active == []


def test_single_file_replay_stops_after_batch_that_reaches_threshold(spark, tmp_path):
    rows = [(n, n % 2, second(n // 400), str(n)) for n in reversed(range(10_000))]
    rows += [(-1, 0, second(11), "ping"), (-2, 0, second(12), "ping")]
    data_dir = append_rows(tmp_path, "stream_lines", rows)
    work_dir = str(tmp_path / "state")

    def replay(threshold):
        report_df = feeds.replayed_stream_report(
            spark, data_dir, threshold, work_dir=work_dir
        )
        return sorted(report_df.collect())

    expected_at_threshold = [
        (0, 2400, 1, 2400, 4798, True),
        (1, 2400, 0, 2400, 4799, True),
    ]
    assert replay(4500) == expected_at_threshold
    append_rows(tmp_path, "stream_lines", [(-3, 1, second(0), "-5")])
    assert replay(4500) == replay(4800) == expected_at_threshold
    assert replay(20_000) == [
        (0, 5000, 2, 5000, 9998, False),
        (1, 5001, 0, 5001, 9999, False),
    ]


def test_text_file_backlog_stops_at_threshold(spark, tmp_path):
    for file_index in range(30):
        (tmp_path / f"{file_index}.txt").write_text("7\n" * 40)
    report_df = feeds.top_k_report(
        spark, str(tmp_path), source_format="text", threshold=100
    )
    assert report_df.select("item", "freq").collect() == [(7, 120)]


def test_live_feed_waits_for_idle_source_by_default(spark, tmp_path, monkeypatch):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "first").write_text("1\n2\n3\n")
    (tmp_path / "second").write_text("4\n5\n6\n")
    timer = threading.Timer(
        4, (tmp_path / "second").rename, [tmp_path / "feed" / "second"]
    )
    # Start the idle period when the first batch is logged.
    monkeypatch.setattr(
        feeds.logger, "info", lambda _, batch_id, *args: batch_id or timer.start()
    )
    report_df = feeds.live_stream_report(
        spark, str(tmp_path / "feed"), 6, source_format="text"
    )
    assert report_df.collect() == [(0, 6, 0, 6, 6, True)]


def test_streaming_sketch_matches_batch_sketch(spark, tmp_path, crash_after_write):
    feed_dir = tmp_path / "feed"
    hashes = SeededHashes(depth=3, width=16)
    feed_dir.mkdir()

    def run_sketch():
        options = {"port": 9, "work_dir": str(tmp_path / "state"), "idle_seconds": 0}
        return feeds.sketch_feed(spark, str(feed_dir), hashes, 1, 90, "text", **options)

    (feed_dir / "first").write_text("ping\n" + "".join(f"{n}\n" for n in range(60)))
    run_sketch()
    (feed_dir / "second").write_text("".join(f"{n}\n" for n in range(40, 100)))
    with crash_after_write(2):
        run_sketch()
    items_df = spark.range(1, 60).union(spark.range(40, 91)).select(F.lit(9), "id")
    expected_df = build_sketch(items_df.toDF("port", "item"), hashes, ["port"])
    assert sorted(run_sketch().collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("n_writes", [1, 2, 3, 4])
def test_feed_sketch_recovers_from_crash(spark, tmp_path, crash_after_write, n_writes):
    append_rows(
        tmp_path, "stream_lines", [(1, 7, second(0), "5"), (2, 8, second(1), "ping")]
    )
    options = {
        "hashes": SeededHashes(depth=1, width=1),
        "work_dir": f"{tmp_path}/state",
    }
    with crash_after_write(n_writes):
        feeds.live_feed_sketch(spark, str(tmp_path), **options)
    append_rows(tmp_path, "stream_lines", [(3, 7, second(2), "5")])
    result_df = feeds.live_feed_sketch(spark, str(tmp_path), **options)
    assert sorted(result_df.drop("counters").collect()) == [
        (7, 0, 2, 1.0),
        (8, 0, 0, None),
    ]

    log_df = spark.read.parquet(f"{tmp_path}/state/batches")
    assert sorted(log_df.select("batch_id", "port", "n_items").collect()) == [
        (0, 7, 1),
        (0, 8, 0),
        (1, 7, 1),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/state/rejected").join(
        log_df, "attempt", "left_semi"
    )
    assert rejected_df.select("port", "line", "freq").collect() == [(8, "ping", 1)]
    with pytest.raises(ValueError, match="was started with"):
        feeds.live_feed_sketch(spark, str(tmp_path), right=9, **options)


def test_feed_sketch_stops_at_batch_time_boundary_and_can_resume(spark, tmp_path):
    append_rows(
        tmp_path, "stream_lines", [(n, 7, second(n // 3), "5") for n in range(12)]
    )
    options = {
        "hashes": SeededHashes(depth=1, width=1),
        "work_dir": f"{tmp_path}/state",
    }
    for threshold, n_items in ((4, 6), (4, 6), (None, 12)):
        (row,) = feeds.live_feed_sketch(
            spark, str(tmp_path), threshold=threshold, **options
        ).collect()
        assert row.n_in_range == abs(row.counters[0]) == n_items


def test_counts_accumulate_across_socket_connections(spark, tmp_path, monkeypatch):
    # Stub the socket with a file stream that delivers the same three lines on every connection.
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines").write_text("1\n2\n2\n")
    stream_df = spark.readStream.text(str(tmp_path / "feed"))
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: stream_df)
    for n in (1, 2):
        counts_df = feeds.consume_feed(
            spark, "host", "socket", 7, f"{tmp_path}/state", idle_seconds=0
        )
        assert sorted(counts_df.collect()) == [(7, 1, n), (7, 2, 2 * n)]


def test_sketch_reports_are_exact_or_within_error_bounds(spark, data_dir):
    parsed = run_sql(data_dir, PARSED_ITEMS_SQL)
    items_by_port = defaultdict(list)
    for port, item in zip(*[column.to_pylist() for column in parsed.columns]):
        items_by_port[port] += [] if item is None else [item]
    reports = feeds.sketch_accuracy_report(spark, data_dir).collect()
    top_k_rows = feeds.top_k_report(spark, data_dir).orderBy("place").collect()
    assert sorted(report.port for report in reports) == sorted(items_by_port)

    for report in reports:
        exact = Counter(
            item for item in items_by_port[report.port] if 1 <= item <= 10**9
        )
        ranked = sorted(exact, key=lambda item: (-exact[item], item))
        top = [row for row in top_k_rows if row.port == report.port]
        assert report[1:4] == (
            len(items_by_port[report.port]),
            exact.total(),
            len(exact),
        )
        assert [row[1:4] for row in top] == [
            (x, n, exact[x]) for n, x in enumerate(ranked[:20], 1)
        ]
        if not exact:
            assert report[4:] == (None, None, None)
            continue
        tail_norm = math.hypot(*[exact[item] for item in ranked[20:]])
        relative_errors = [abs(row.freq - row.est_freq) / row.freq for row in top]
        assert all(abs(row.freq - row.est_freq) <= tail_norm / 16 for row in top)
        assert report.avg_rel_err == pytest.approx(statistics.fmean(relative_errors))
        assert report.f2 == pytest.approx(
            (math.hypot(*exact.values()) / exact.total()) ** 2
        )
        assert report.f2_estimate == pytest.approx(report.f2, rel=0.1)


def test_partitioned_top_k_ranking_matches_direct_ranking(spark, awkward_dir, request):
    expected = sorted(feeds.top_k_report(spark, awkward_dir).collect())
    request.getfixturevalue("tiny_limits")
    assert sorted(feeds.top_k_report(spark, awkward_dir).collect()) == expected


def test_narrow_sketch_reports_larger_errors(spark, awkward_dir):
    narrow, wide = (
        feeds.sketch_accuracy_report(
            spark, awkward_dir, SeededHashes(3, width), port=1
        ).first()
        for width in (4, 4096)
    )
    assert narrow.avg_rel_err > 0.2 > 0.01 > wide.avg_rel_err


def test_feed_jobs_reject_invalid_arguments(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least 1"):
        feeds.top_k_report(spark, awkward_dir, k=0)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        feeds.distinct_items_report(spark, f"{awkward_dir}/missing")
    for source_format in ("socket", "carrier pigeon"):
        with pytest.raises(ValueError, match="source"):
            feeds.consume_feed(spark, "localhost", source_format)
