"""Upsert deliveries (input batches) into aggregate tables with exactly-once semantics.

Parquet cannot be updated in place, so each merge writes its aggregates to a new directory under
``segments``, then commits by appending a row to ``log`` that lists the active segments and the
newly merged deliveries. Readers combine only the segments in the log, so a failure between the two
writes leaves the table unchanged. Recent segments are compacted into the new one unless they are
much larger, which keeps the segment count logarithmic without rewriting a large table for a small
delivery. Superseded segments are retained for in-flight readers and rollback. Each table supports
only a single writer.

    python -m tallyspark.sources.upserts words DOCUMENTS TABLE_DIR
    python -m tallyspark.sources.upserts edges EDGES TABLE_DIR
    python -m tallyspark.sources.upserts items DATA_DIR TABLE_DIR
"""

import argparse
import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parsing import WORD_SEPARATOR
from tallyspark.streaming import ITEM_SCHEMA
from tallyspark.streaming.state import claim_work_dir, default_settings, open_stream
from tallyspark.workspace import ensure_checkpoint_dir, sized_tasks

# Skip compacting a segment whose input row count exceeds this multiple of the new segment's.
SEGMENT_RATIO = 2

MAX_BROADCAST_IDS = 500_000
# Streaming input is split before row counts are known. This size holds a few million records.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
# Approximate on-disk size of a record's unique ID, regardless of how well other columns compress.
MIN_BYTES_PER_RECORD = 4
# Without this, a small batch would produce one cached block and one ID file per shuffle partition.
CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

LOG_SCHEMA = """
    version int, segments array<struct<name: string, n_rows: long>>, totals map<string, string>,
    deliveries array<string>, checksums array<string>
"""


def aggregate_totals(df: DataFrame, agg_funcs: Mapping[str, str]) -> DataFrame:
    """Aggregate each column in ``agg_funcs`` with its function, grouping by all other columns."""
    agg_exprs = [
        F.call_function(func, F.col(name)).alias(name)
        for name, func in agg_funcs.items()
    ]
    return df.groupBy(df.drop(*agg_funcs).columns).agg(*agg_exprs).select(df.columns)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the latest committed version of a merged table."""
    commit_log = spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/log")
    last_commit = commit_log.orderBy(F.desc("version")).first()
    if last_commit is None:
        raise ValueError(f"no merge into {table_dir} has finished yet")
    df = spark.read.parquet(
        *[f"{table_dir}/segments/{name}" for name, _ in last_commit.segments]
    )
    return (
        aggregate_totals(df, last_commit.totals)
        if len(last_commit.segments) > 1
        else df
    )


def merge_deliveries(
    source: DataFrame, updates: DataFrame, table_dir: str, agg_funcs: Mapping[str, str]
) -> None:
    """Idempotently merge new deliveries into the table, creating it on the first merge.

    ``source`` is the raw input and ``updates`` holds the derived rows to merge; both need a date or
    numeric ``delivery`` column. ``agg_funcs`` maps each non-key column to its aggregate function
    (sum, min or max). Raises ``ValueError`` if the content of an already merged delivery has
    changed, since skipping it would lose rows and merging it again would double-count.
    """
    spark = updates.sparkSession
    log_dir = f"{table_dir}/log"
    spark.createDataFrame([], LOG_SCHEMA).limit(0).write.mode("ignore").parquet(log_dir)
    commit_log = spark.read.schema(LOG_SCHEMA).parquet(log_dir)
    last_commit = commit_log.orderBy(F.desc("version")).first()

    delivery_id = F.coalesce(F.col("delivery").cast("string"), F.lit("null"))
    checksum = F.concat_ws(
        "/", F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20, 0)"))
    )
    merged = commit_log.select(
        F.inline(F.arrays_zip("deliveries", "checksums")).alias("name", "merged")
    )
    incoming = (
        source.groupBy(delivery_id.alias("name"))
        .agg(F.count("*").alias("n_rows"), checksum.alias("checksum"))
        .join(merged, "name", "left")
        .collect()
    )
    if changed_ids := sorted(
        row.name for row in incoming if row.merged not in (None, row.checksum)
    ):
        raise ValueError(
            f"deliveries {changed_ids} differ from those merged into {table_dir} before"
        )
    pending = sorted(row for row in incoming if row.merged is None)
    if last_commit and not pending:
        return

    pending_ids = [row.name for row in pending]
    updates = updates.filter(delivery_id.isin(pending_ids)).drop("delivery")
    version, segments = (
        (last_commit.version + 1, last_commit.segments) if last_commit else (1, [])
    )
    n_rows = sum(row.n_rows for row in pending)
    while segments and segments[-1].n_rows <= SEGMENT_RATIO * n_rows:
        segment = segments.pop()
        existing = spark.read.schema(updates.schema).parquet(
            f"{table_dir}/segments/{segment.name}"
        )
        updates = updates.unionByName(existing)
        n_rows = n_rows + segment.n_rows
    new_segment = f"{version}-{uuid.uuid4().hex}"
    aggregate_totals(updates, agg_funcs).write.parquet(
        f"{table_dir}/segments/{new_segment}"
    )

    checksums = [row.checksum for row in pending]
    entry = (
        version,
        [*segments, (new_segment, n_rows)],
        dict(agg_funcs),
        pending_ids,
        checksums,
    )
    spark.createDataFrame([entry], LOG_SCHEMA).repartition(1).write.mode(
        "append"
    ).parquet(log_dir)


def word_count_upsert(documents: DataFrame, table_dir: str) -> None:
    """Upsert ``documents`` (load_date, text) into a table of word, n, first_date and last_date.

    Each ``load_date`` is one delivery. An already merged date is skipped if its documents are
    unchanged, and raises ``ValueError`` otherwise.
    """
    source = documents.select(F.col("load_date").alias("delivery"), "text")
    words = source.select(
        "delivery",
        F.explode(F.split("text", WORD_SEPARATOR)).alias("word"),
        F.lit(1).cast("long").alias("n"),
        F.col("delivery").alias("first_date"),
        F.col("delivery").alias("last_date"),
    )
    agg_funcs = {"n": "sum", "first_date": "min", "last_date": "max"}
    merge_deliveries(source, words, table_dir, agg_funcs)


def edge_store_upsert(edges: DataFrame, table_dir: str) -> None:
    """Upsert ``edges`` (u, v, load_date) into a table of u < v, n_rows, first_date and last_date.

    Each ``load_date`` is one delivery. An already merged date is skipped if its rows are unchanged,
    and raises ``ValueError`` otherwise. Self-loops and rows with a null endpoint are dropped.
    """
    source = edges.select(F.col("load_date").alias("delivery"), "u", "v")
    canonical_edges = source.filter(F.col("u") != F.col("v")).select(
        "delivery",
        F.least("u", "v").alias("u"),
        F.greatest("u", "v").alias("v"),
        F.lit(1).cast("long").alias("n_rows"),
        F.col("delivery").alias("first_date"),
        F.col("delivery").alias("last_date"),
    )
    agg_funcs = {"n_rows": "sum", "first_date": "min", "last_date": "max"}
    merge_deliveries(source, canonical_edges, table_dir, agg_funcs)


def drop_known_records(
    records: DataFrame, known_ids: DataFrame, stats: Row
) -> DataFrame:
    """Drop ``records`` whose ID is in ``known_ids``, using a null-safe anti join.

    ``stats`` holds the records' ``n_rows`` and their ``lowest`` and ``highest`` ID. Known IDs
    outside that range are pruned using file statistics. Small batches also use a broadcast semi
    join, so only the matching known IDs are shuffled.
    """
    known_id = F.col("known_id")
    known_ids = known_ids.filter(
        known_id.between(stats.lowest, stats.highest) | known_id.isNull()
    )
    ids_match = known_id.eqNullSafe(F.col("record_id"))
    if stats.n_rows <= MAX_BROADCAST_IDS:
        known_ids = known_ids.join(
            F.broadcast(records.select("record_id")), ids_match, "left_semi"
        )
    return records.join(known_ids, ids_match, "left_anti")


def estimate_max_records(batch: DataFrame) -> int:
    """Estimate the maximum record count of ``batch`` from its input splits, without reading it."""
    split_bytes = (
        batch.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return batch.rdd.getNumPartitions() * split_bytes // MIN_BYTES_PER_RECORD


def item_frequencies_exactly_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ``stream_items`` into a table of port, item, ``freq`` and ``last_batch_time``.

    Records are deduplicated by ``record_id`` across the entire stream, however late a duplicate
    arrives. Each micro-batch merges its new records as one delivery, so replaying a batch after a
    crash is idempotent. Rerun with the same ``work_dir`` to process files that have arrived since
    the last run.

    IDs from earlier batches are stored in a table and joined in bulk, which is far cheaper than a
    state store lookup and update per record. Each batch's files are read once, and its deduplicated
    records are persisted to executor disk until their IDs and aggregates are written.
    """
    ensure_checkpoint_dir(spark)
    work_dir = claim_work_dir(
        spark, work_dir, "item_frequencies_exactly_once", known_ids="table"
    )
    ids_dir = f"{work_dir}/known_ids"

    def write_record_ids(records: DataFrame, batch_id: int) -> Row:
        observation = Observation()
        ids = records.select(F.col("record_id").alias("known_id")).observe(
            observation,
            F.count("*").alias("n_rows"),
            F.min("known_id").alias("lowest"),
            F.max("known_id").alias("highest"),
        )
        ids.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(
            ids_dir, "append"
        )
        return Row(**observation.get)

    def upsert_aggregates(records: DataFrame, batch_id: int, stats: Row) -> None:
        if batch_id > 0:
            # Exclude this batch's own IDs, whether written by this attempt or by a failed one.
            known_ids = records.sparkSession.read.schema(
                "known_id long, batch long"
            ).parquet(ids_dir)
            records = drop_known_records(
                records, known_ids.filter(F.col("batch") < batch_id), stats
            )
        updates = records.select(
            "port",
            "item",
            F.lit(1).cast("long").alias("freq"),
            F.col("batch_time").alias("last_batch_time"),
        )
        agg_funcs = {"freq": "sum", "last_batch_time": "max"}
        with sized_tasks(records.sparkSession, stats.n_rows):
            # Checkpoint the aggregates because the merge reads its input twice.
            totals = (
                aggregate_totals(updates, agg_funcs)
                .withColumn("delivery", F.lit(batch_id))
                .checkpoint()
            )
            merge_deliveries(totals, totals, work_dir, agg_funcs)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = batch.dropDuplicates(["record_id"])
        try:
            with sized_tasks(batch.sparkSession, estimate_max_records(batch)):
                stats = write_record_ids(
                    records.persist(StorageLevel.DISK_ONLY), batch_id
                )
            upsert_aggregates(records, batch_id, stats)
        finally:
            records.unpersist()

    items = open_stream(spark, f"{data_dir}/stream_items.parquet", ITEM_SCHEMA)
    with default_settings(spark, SMALL_SPLIT_SETTINGS | CACHE_COALESCE_SETTINGS):
        (
            items.filter(F.col("item").isNotNull())
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    return read_table(spark, work_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Merge deliveries into a stored table."
    )
    parser.add_argument("table", choices=["words", "edges", "items"])
    parser.add_argument(
        "input", help="Parquet deliveries; for items, the folder of tables"
    )
    parser.add_argument(
        "table_dir", help="folder of the stored table, created on the first run"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"upsert_{args.table}").getOrCreate()
    if args.table == "words":
        word_count_upsert(spark.read.parquet(args.input), args.table_dir)
    elif args.table == "edges":
        edge_store_upsert(spark.read.parquet(args.input), args.table_dir)
    else:
        item_frequencies_exactly_once(spark, args.input, args.table_dir)


if __name__ == "__main__":
    main()
