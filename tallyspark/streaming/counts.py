"""Exact running counts of item and document streams.

The item jobs read ``stream_items``, ignore null items and do not deduplicate input records.

Running totals are kept in Spark's state store and read directly from it, so the cost of reading a
result does not depend on the number of micro-batches processed.

    python -m tallyspark.streaming.counts item_frequencies DATA_DIR OUTPUT --work-dir STATE --follow
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.words import count_terms
from tallyspark.streaming import DOCUMENT_SCHEMA, ITEM_SCHEMA
from tallyspark.streaming.state import (
    add_run_options,
    claim_work_dir,
    deduplicate_stream,
    run_stateful_aggregation,
    open_stream,
    run_query,
    use_rocksdb_state_store,
)

MIN_ITEM, MAX_ITEM = -(2**63), 2**63 - 1


def stream_items_in_range(
    spark: SparkSession, data_dir: str, left: int, right: int
) -> DataFrame:
    """Stream the rows of ``stream_items`` that have an item in [left, right]."""
    items = open_stream(spark, f"{data_dir}/stream_items.parquet", ITEM_SCHEMA)
    return items.filter(F.col("item").between(left, right))


def append_items(items: DataFrame, work_dir: str, **run_options) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    writer = items.writeStream.format("parquet").option("path", f"{work_dir}/items")
    run_query(
        writer.option("checkpointLocation", f"{work_dir}/checkpoint"), **run_options
    )
    return items.sparkSession.read.schema(items.schema).parquet(f"{work_dir}/items")


def filter_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    left: int = 1,
    right: int = 1_000_000_000,
    **run_options,
) -> DataFrame:
    """Return ``record_id``, ``port`` and ``item`` of every row with an item in [left, right]."""
    work_dir = claim_work_dir(spark, work_dir, "filter_range", interval=(left, right))
    in_range = stream_items_in_range(spark, data_dir, left, right).select(
        "record_id", "port", "item"
    )
    return append_items(in_range, work_dir, **run_options)


def range_length(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    left: int = 1,
    right: int = 1_000_000_000,
    **run_options,
) -> DataFrame:
    """Return ``n_in_range``, the running count of items in [left, right]."""
    work_dir = claim_work_dir(spark, work_dir, "range_length", interval=(left, right))
    item_count = stream_items_in_range(spark, data_dir, left, right).agg(
        F.count("*").alias("n")
    )
    total = run_stateful_aggregation(item_count, work_dir, **run_options)
    return total.agg(F.zeroifnull(F.max("n")).alias("n_in_range"))


def stream_length(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **run_options
) -> DataFrame:
    """Return ``n_items``, the running count of all non-null items."""
    item_count = range_length(
        spark, data_dir, work_dir, MIN_ITEM, MAX_ITEM, **run_options
    )
    return item_count.toDF("n_items")


def largest_item(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **run_options
) -> DataFrame:
    """Return ``max_item``, the running maximum, or null if no items have arrived."""
    work_dir = claim_work_dir(spark, work_dir, "largest_item")
    max_item = stream_items_in_range(spark, data_dir, MIN_ITEM, MAX_ITEM).agg(
        F.max("item").alias("item")
    )
    return run_stateful_aggregation(max_item, work_dir, **run_options).agg(
        F.max("item").alias("max_item")
    )


def distinct_items(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    left: int = MIN_ITEM,
    right: int = MAX_ITEM,
    **run_options,
) -> DataFrame:
    """Deduplicate the stream on ``item``, append new items to a table, and return that table.

    Seen items are tracked in the state store, so micro-batches never read the output table and
    restarts do not emit duplicates.
    """
    work_dir = claim_work_dir(spark, work_dir, "distinct_items", interval=(left, right))
    items = stream_items_in_range(spark, data_dir, left, right).select("item")
    with use_rocksdb_state_store(spark):
        return append_items(deduplicate_stream(items, "item"), work_dir, **run_options)


def range_distinct_count(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    left: int = 1,
    right: int = 1_000_000_000,
    **run_options,
) -> DataFrame:
    """Return ``n_distinct``, the exact running count of distinct items in [left, right].

    Deduplication and counting are chained in one query, so the result is a single state row and the
    items never need to be written to a table or read back.
    """
    work_dir = claim_work_dir(
        spark, work_dir, "range_distinct_count", interval=(left, right)
    )
    items = stream_items_in_range(spark, data_dir, left, right).select("item")
    n_distinct = deduplicate_stream(items, "item").agg(F.count("*").alias("n"))
    with use_rocksdb_state_store(spark):
        total = run_stateful_aggregation(n_distinct, work_dir, **run_options)
    return total.agg(F.zeroifnull(F.max("n")).alias("n_distinct"))


def distinct_item_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **run_options
) -> DataFrame:
    """Return ``n_distinct``, the exact running count of distinct items."""
    return range_distinct_count(
        spark, data_dir, work_dir, MIN_ITEM, MAX_ITEM, **run_options
    )


def item_frequencies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    left: int = 1,
    right: int = 1_000_000_000,
    **run_options,
) -> DataFrame:
    """Return every ``item`` in [left, right] with its running ``freq``."""
    work_dir = claim_work_dir(
        spark, work_dir, "item_frequencies", interval=(left, right)
    )
    items = stream_items_in_range(spark, data_dir, left, right)
    frequencies = items.groupBy("item").agg(F.count("*").alias("freq"))
    with use_rocksdb_state_store(spark):
        return run_stateful_aggregation(frequencies, work_dir, **run_options)


def stream_word_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **run_options
) -> DataFrame:
    """Return count ``n`` and document frequency ``n_docs`` per ``word`` in ``corpus_lines``."""
    work_dir = claim_work_dir(spark, work_dir, "stream_word_count")
    documents = open_stream(spark, f"{data_dir}/corpus_lines.parquet", DOCUMENT_SCHEMA)
    counts = (
        count_terms(documents)
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_docs"))
    )
    with use_rocksdb_state_store(spark):
        return run_stateful_aggregation(counts, work_dir, **run_options)


JOBS = (
    filter_range,
    range_length,
    stream_length,
    largest_item,
    distinct_items,
    distinct_item_count,
    range_distinct_count,
    item_frequencies,
    stream_word_count,
)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Keep exact counts of a stream.", argument_default=argparse.SUPPRESS
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds the arriving table")
    parser.add_argument("output", help="new folder for the result so far")
    add_run_options(parser)
    parser.add_argument("--left", type=int)
    parser.add_argument("--right", type=int)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
