"""End-to-end tests for each module's CLI, from argument parsing to written or printed output."""

import pytest

from tallyspark.plans import (
    cohesion,
    frequencies,
    graphs,
    sketches,
    triangle_counts,
    triangle_estimates,
    triangle_reports,
    words,
)
from tallyspark.sources import text_files, upserts
from tallyspark.streaming import counts, feeds, summaries, timeline, triangles


@pytest.mark.parametrize(
    "module, command, n_rows",
    [
        (words, "top_words --k 3", 3),
        (graphs, "color_load_profile --color-counts 3 5 --coefficients 1 0", 2),
        (triangle_counts, "triangles_by_color_triple --colors 1", 1),
        (triangle_estimates, "median_triangle_estimate --hash 1 0 --hash 5 2", 2),
        (cohesion, "k_core --k 1000", 0),
        (frequencies, "top_k_items --left -5 --right 0", 2),
        (sketches, "top_k_relative_error --widths 3 5 7", 3),
        (text_files, "edge_file_audit", 4),
        (counts, "distinct_items --left 1 --right 4", 4),
        (counts, "item_frequencies --left 1 --right 4 --follow 0", 4),
        (timeline, "consume_until --thresholds 1 2 3", 3),
        (summaries, "count_sketch --width 2", 8),
        (triangles, "stream_triangle_estimate --colors 2", 1),
    ],
)
def test_job_writes_its_result(spark, awkward_dir, tmp_path, module, command, n_rows):
    job, *options = command.split()
    module.main([job, awkward_dir, str(tmp_path / "out"), *options])
    assert spark.read.parquet(str(tmp_path / "out")).count() == n_rows


def read_stdout(capsys):
    return capsys.readouterr().out.replace(" ", "")


def test_corpus_report_is_printed(spark, tmp_path, capsys):
    (tmp_path / "in.txt").write_text("a b a\nccc\n")
    words.main(
        ["corpus_report", f"{tmp_path}/in.txt", f"{tmp_path}/out", "--partitions", "2"]
    )
    assert "|2|3|1.666" in read_stdout(capsys)


@pytest.mark.parametrize(
    "command, heading, row",
    [
        (
            "compare 1 3",
            "node_color_estimate|edge_group_estimate|",
            "|in.txt|3|1|3|1|1|",
        ),
        ("count 1 3 0", "repetitions|estimate|", "|in.txt|3|0|1|3|1|"),
        ("count 9 3 2", "repetitions|triangles|", "|in.txt|3|0|9|3|1|"),
    ],
)
def test_triangle_reports_are_printed(spark, tmp_path, capsys, command, heading, row):
    (tmp_path / "in.txt").write_text("1,2\n2,3\n3,1\n")
    triangle_reports.main([*command.split(), f"{tmp_path}/in.txt", "--strict"])
    output = read_stdout(capsys)
    assert heading in output and row in output and "Runningtime" in output


def test_timing_report_is_printed_and_stored_with_its_parameters(
    spark, tmp_path, capsys
):
    (tmp_path / "in.txt").write_text("1,2\n2,3\n3,1\n1,1\n")
    options = ["--partitions", "3", "--output-dir", f"{tmp_path}/out"]
    triangle_reports.main(["time", "1", "2", f"{tmp_path}/in.txt", *options])
    assert "|node_colors|2|4|1|" in read_stdout(capsys)
    report_df = spark.read.parquet(f"{tmp_path}/out/report")
    assert (
        report_df.select("triangles", "colors", "partitions").collect()
        == [(1, 1, 3)] * 3
    )


def test_feed_reports_print_top_items_only_when_k_is_at_most_20(
    spark, tmp_path, capsys
):
    (tmp_path / "in.txt").write_text("4\n4\n4\n2\n99\n")
    source_args = [str(tmp_path), "8888", "--source-format", "text"]
    feeds.main(["distinct", *source_args, "--follow", "--threshold", "2"])
    assert "|8888|5|0|3|99|" in read_stdout(capsys)
    for k, is_listed in (("20", True), ("21", False)):
        feeds.main(["sketch", "5", "1000", "-10", "10", k, *source_args])
        output = read_stdout(capsys)
        assert (
            f"5x1000,[-10,10],top{k}" in output
            and "|8888|5|4|2|0.625|0.625|0.0|" in output
        )
        assert ("|8888|4|1|3|3.0|" in output) == is_listed


def test_feed_results_are_written_without_truncation(spark, tmp_path):
    (tmp_path / "in.txt").write_text("".join(f"{n}\n" for n in range(1500)))
    io_args = [str(tmp_path / "in.txt"), "--source-format", "text", "--output"]
    feeds.main(["sketch", "3", "8", "0", "2000", "1200", *io_args, f"{tmp_path}/a"])
    feeds.main(["cells", "3", "8", "0", "2000", *io_args, f"{tmp_path}/b"])
    for table, n_rows in {
        "a/report": 1,
        "a/top_items": 1200,
        "b/report": 1,
        "b/cells": 24,
    }.items():
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == n_rows


def test_upsert_creates_target_table(spark, awkward_dir, tmp_path):
    upserts.main(["edges", f"{awkward_dir}/graph_edges.parquet", str(tmp_path)])
    n_edges = graphs.simple_graph(spark, awkward_dir).count()
    assert upserts.read_table(spark, str(tmp_path)).count() == n_edges


@pytest.mark.parametrize(
    "module, command",
    [
        (words, "corpus_report in out --partitions two"),
        (triangle_reports, "compare 0 5 in"),
        (triangle_reports, "count 4 0 1 in"),
        (triangle_reports, "count 4 1.5 1 in"),
        (triangle_reports, "time 4 5 in --partitions 0"),
        (feeds, "sketch 0 8 1 9 5 in"),
        (feeds, "sketch 3 8 1 9 0 in"),
        (feeds, "sketch 3 8 one 9 5 in"),
    ],
)
def test_invalid_arguments_are_rejected(module, command):
    with pytest.raises(SystemExit, match="2"):
        module.main(command.split())
