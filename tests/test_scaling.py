"""Tests for scalability properties that small results hide: query plans, shuffle size and skew."""

import math
import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyspark import workspace
from tallyspark.operators import skew, triangles
from tallyspark.plans import frequencies, graphs, sketches, triangle_counts, words
from tallyspark.streaming import feeds
from tallyspark.workspace import ensure_checkpoint_dir, new_work_dir_path


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        words.tokenize,
        words.term_counts,
        graphs.monochrome_edges,
        graphs.color_triple_edges,
        sketches.estimate_frequencies,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, awkward_dir, capsys, job):
    assert ") Exchange" not in get_query_plan(job(spark, awkward_dir), capsys)


@pytest.mark.parametrize(
    "job",
    [
        frequencies.range_statistics,
        sketches.sketch_join_size,
        sketches.sketch_tradeoff_sweep,
        triangle_counts.ordered_together_triangles,
        words.top_words,
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, awkward_dir, capsys, job):
    plan = get_query_plan(job(spark, awkward_dir), capsys)
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "EvalPython"))


def test_top_k_prunes_scan_and_avoids_global_sort(spark, awkward_dir, capsys):
    plan = get_query_plan(frequencies.top_k_items(spark, awkward_dir), capsys)
    assert "ReadSchema: struct<item:bigint>" in plan
    assert "GreaterThanOrEqual(item,1)" in plan
    assert "TakeOrderedAndProject" in plan


def test_adjacency_lists_are_shuffled_once_per_bucket(spark, monkeypatch, work_done):
    monkeypatch.setattr(triangles, "MAX_BROADCAST_BYTES", 0)
    n_vertices = 200
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clique_df = spark.range(n_vertices**2).select(
        F.floor(F.col("id") / n_vertices).alias("u"),
        (F.col("id") % n_vertices).alias("v"),
    )
    graph = triangles.build_graph(clique_df)
    with work_done() as metrics:
        assert graph.triangles.count() == math.comb(n_vertices, 3)
    assert metrics["shuffled"] <= n_vertices * (n_buckets + 1)


def get_shuffled_columns(df, capsys):
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df, capsys)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_adjacency_shuffles_exclude_degree_and_routing_columns(spark, capsys):
    ensure_checkpoint_dir(spark)
    adj_df = triangles.forward_neighbors(
        spark.range(900).selectExpr("id u", "id % 9 v"), [], []
    )
    assert get_shuffled_columns(adj_df, capsys) == [{"u", "neighbors"}]
    probe_df, _ = triangles.copartition_adjacency_lists(adj_df.checkpoint(), [], 4)
    assert get_shuffled_columns(probe_df, capsys) == [
        {"u", "bucket", "salts", "neighbors"}
    ]
    assert probe_df.filter("salt != 0").isEmpty()


def test_adjacency_lists_containing_hubs_are_salted_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    ensure_checkpoint_dir(spark)
    edges_df = spark.range(2, 2002).select(
        F.col("id").alias("u"), F.explode(F.lit([0, 1])).alias("v")
    )
    probe_df, _ = triangles.copartition_adjacency_lists(
        triangles.forward_neighbors(edges_df, [], []), [], 8
    )
    sizes = [row["count"] for row in probe_df.groupBy("bucket").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 400


def test_triangle_partitions_have_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(triangles, "TRIANGLES_PER_TASK", 500)
    triangles_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id % 4000 u", "id v", "-id w"
    )
    by_partition = triangles.repartition_by_first_vertex(triangles_df).groupBy(
        F.spark_partition_id()
    )
    _, sizes, vertex_counts = zip(
        *by_partition.agg(F.count("*"), F.count_distinct("u")).collect()
    )
    assert sum(sizes) == 20_000 and max(sizes) < 750 and sum(vertex_counts) == 4_000


def test_feed_top_k_applies_partial_limit_before_shuffle(spark, awkward_dir, capsys):
    assert "row_number(), 20, Partial" in get_query_plan(
        feeds.top_k_report(spark, awkward_dir), capsys
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    df = spark.range(400).withColumn("key", F.nullif(F.floor(F.sqrt("id")), F.lit(18)))
    lookup_df = spark.range(0, 30, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    salted_df = skew.salted_join(df, lookup_df, ["key"], key_counts_df, how)
    assert (
        salted_df.orderBy("id").collect()
        == df.join(lookup_df, "key", how).orderBy("id").collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = session.range(60_000).withColumn("key", skewed_key)
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    joined_df = skew.salted_join(df, key_counts_df, ["key"], key_counts_df, "inner")
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 1.25 * 60_000 / 8


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir_path(spark, "job")
    second_dir = new_work_dir_path(spark, "job")
    assert first_dir != second_dir
    assert second_dir.startswith(ensure_checkpoint_dir(spark))


def test_cluster_requires_shared_checkpoint_dir(monkeypatch):
    monkeypatch.delenv("TALLYSPARK_WORK_DIR", raising=False)
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_warehouse_conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=context, conf=local_warehouse_conf)
        )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [ensure_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_more_tasks_do_not_increase_adjacency_list_replication(
    spark, monkeypatch, work_done
):
    monkeypatch.setattr(triangles, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(triangles, "MAX_TASK_BYTES", 10_000)
    graph = triangles.build_graph(
        spark.range(200**2).selectExpr("id div 200 u", "id % 200 v")
    )
    with work_done() as metrics:
        assert graph.triangles.count() == math.comb(200, 3)
    assert metrics["shuffled"] < 200 * 6


def test_adjacency_lists_are_aggregated_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 500)
    ensure_checkpoint_dir(spark)
    edges_df = spark.range(10_000, numPartitions=1).selectExpr("id u", "id + 1 v")
    by_partition = triangles.forward_neighbors(edges_df, [], []).groupBy(
        F.spark_partition_id()
    )
    sizes = [size for _, size in by_partition.agg(F.sum(F.size("neighbors"))).collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 750


def test_word_pairs_are_deduplicated_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 500)
    count_spy = Mock(wraps=triangles.count_triangles)
    monkeypatch.setattr(triangle_counts, "count_triangles", count_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus_df = session.range(2_000).selectExpr(
        "concat_ws(' ', id, -1 - id, 'the', id) text"
    )
    corpus_df.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    original_conf = session.conf.getAll
    result_df = triangle_counts.word_graph_triangles(session, str(tmp_path))
    assert (
        result_df.collect() == [(4_001, 6_000, 2_000)]
        and session.conf.getAll == original_conf
    )
    rows_per_file_df = (
        count_spy.call_args.args[0].groupBy("_metadata.file_name").count()
    )
    assert max(size for _, size in rows_per_file_df.collect()) < 500
