"""Test that daily batches are upserted exactly once, regardless of arrival order or crashes."""

import pytest
from pyspark.sql import functions as F

from tallyspark.sources import upserts
from tests.tables import day, append_rows, second

WORD_CASE = (
    upserts.word_count_upsert,
    "text string, load_date date",
    [("a b a", day(3)), ("b  c", day(4)), (None, day(4)), ("a", day(5)), ("a", day(5))],
    [
        ("", 1, day(4), day(4)),
        ("a", 4, day(3), day(5)),
        ("b", 2, day(3), day(4)),
        ("c", 1, day(4), day(4)),
    ],
)
EDGE_CASE = (
    upserts.edge_store_upsert,
    "u long, v long, load_date date",
    [(1, 2, day(3)), (1, 2, day(3)), (3, 3, day(3)), (None, 1, day(4)), (2, -7, day(4))]
    + [(2, 1, day(5))],
    [(-7, 2, 1, day(4), day(4)), (1, 2, 3, day(3), day(5))],
)


@pytest.mark.parametrize("merge, schema, rows, expected", [WORD_CASE, EDGE_CASE])
def test_overlapping_out_of_order_batches_are_applied_once(
    spark, tmp_path, merge, schema, rows, expected
):
    source_df = spark.createDataFrame(rows, schema).coalesce(1)
    for days in ([], [5], [3, 5], [3], [3, 4, 5]):
        merge(source_df.filter(F.dayofmonth("load_date").isin(days)), str(tmp_path))
    commit_log = spark.read.parquet(str(tmp_path / "log")).orderBy("version")
    assert sorted(upserts.read_table(spark, str(tmp_path)).collect()) == expected
    assert [row.deliveries for row in commit_log.collect()] == [
        [],
        *[[str(day(n))] for n in (5, 3, 4)],
    ]


@pytest.mark.parametrize("writes, is_committed", [(2, False), (3, True)])
def test_upsert_is_atomic_and_recovers_after_crash(
    spark, tmp_path, crash_after_write, writes, is_committed
):
    merge, schema, rows, expected = EDGE_CASE
    source_df = spark.createDataFrame(rows, schema).coalesce(1)
    merge(source_df.filter(F.col("load_date") == day(3)), str(tmp_path))
    before_crash = upserts.read_table(spark, str(tmp_path)).collect()

    with crash_after_write(writes):
        merge(source_df, str(tmp_path))
    after_crash = sorted(upserts.read_table(spark, str(tmp_path)).collect())
    assert after_crash == (expected if is_committed else before_crash)

    merge(source_df, str(tmp_path))
    assert sorted(upserts.read_table(spark, str(tmp_path)).collect()) == expected


@pytest.mark.parametrize("merge, schema, rows, expected", [WORD_CASE, EDGE_CASE])
def test_rejects_changes_to_committed_batch(
    spark, tmp_path, merge, schema, rows, expected
):
    merge(spark.createDataFrame(rows, schema).coalesce(1), str(tmp_path))
    modified_df = spark.createDataFrame([(*rows[0][:-1], day(5))], schema).coalesce(1)
    with pytest.raises(ValueError, match="2025-03-05.* differ"):
        merge(modified_df, str(tmp_path))
    assert sorted(upserts.read_table(spark, str(tmp_path)).collect()) == expected


def test_small_upserts_do_not_scan_or_rewrite_large_table(spark, tmp_path, work_done):
    def make_path_graph(n_edges, load_day):
        edges = spark.range(n_edges, numPartitions=1)
        return edges.select("id", edges.id + 1, F.lit(day(load_day))).toDF(
            "u", "v", "load_date"
        )

    upserts.edge_store_upsert(make_path_graph(50_000, 1), str(tmp_path))
    with work_done() as metrics:
        for load_day in range(2, 6):
            upserts.edge_store_upsert(make_path_graph(2, load_day), str(tmp_path))
    latest_commit = (
        spark.read.parquet(str(tmp_path / "log")).orderBy(F.desc("version")).first()
    )
    table = upserts.read_table(spark, str(tmp_path))
    assert 0 < max(metrics.values()) < 200 and len(latest_commit.segments) <= 3
    assert (table.count(), table.orderBy("u").first()) == (
        50_000,
        (0, 1, 5, day(1), day(5)),
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_deduplicates_records_without_state_store(
    spark, tmp_path, monkeypatch, crash_after_write, max_broadcast
):
    def ingest_batch(*ids):
        append_rows(
            tmp_path,
            "stream_items",
            [(record_id, 1, second(0), 5) for record_id in ids],
        )
        return upserts.item_frequencies_exactly_once(
            spark, str(tmp_path), f"{tmp_path}/table"
        )

    monkeypatch.setattr(upserts, "MAX_BROADCAST_IDS", max_broadcast)
    ingest_batch(1, 1, None, 9)
    with crash_after_write(4):
        ingest_batch(9, 2, 2, None)
    assert ingest_batch(1, 2, 3).select("port", "item", "freq").collect() == [(1, 5, 5)]
    assert not list(tmp_path.glob("table/checkpoint/state/*"))


def test_batch_is_read_once_and_unpersisted(spark, tmp_path, work_done):
    def count_cached_rdds():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    n_records = 20_000
    cached_before = count_cached_rdds()
    for start_id in (0, n_records):
        rows = [(start_id + n, 1, second(0), n % 3) for n in range(n_records)]
        data_dir = append_rows(tmp_path, "stream_items", rows)
        with work_done() as metrics:
            table = upserts.item_frequencies_exactly_once(
                spark, data_dir, f"{tmp_path}/table"
            )
        assert n_records <= metrics["read"] < 1.1 * n_records
    assert table.agg(F.sum("freq")).first()[0] == 2 * n_records
    assert count_cached_rdds() <= cached_before
    assert len(list(tmp_path.glob("table/known_ids/part-*"))) == 2


def test_handles_null_fields_and_batches_with_no_new_records(spark, tmp_path):
    def ingest_batch(*rows):
        data_dir = append_rows(tmp_path, "stream_items", list(rows))
        table = upserts.item_frequencies_exactly_once(
            spark, data_dir, f"{tmp_path}/table"
        )
        return set(table.select("port", "item", "freq").collect())

    null_item = (1, 1, second(0), None)
    null_id = (None, 1, second(0), 5)
    null_port = (2, None, second(0), 5)
    null_time = (3, 1, None, 5)
    assert ingest_batch(null_item) == set()
    assert ingest_batch(null_id, null_id, null_port, null_port, null_time) == {
        (1, 5, 2),
        (None, 5, 1),
    }
    assert ingest_batch(null_id) == ingest_batch(null_item) == {(1, 5, 2), (None, 5, 1)}
    # A row with a null item does not mark its ID as seen, so a later row with that ID is counted.
    assert ingest_batch(null_port, (1, 1, second(0), 5)) == {(1, 5, 3), (None, 5, 1)}
