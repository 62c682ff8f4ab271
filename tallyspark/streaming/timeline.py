"""Event-time aggregations of item streams, by one-second batch and by tumbling window.

Every job reads ``stream_items``. Rows are assigned by ``batch_time`` regardless of arrival time;
null items are ignored and duplicate rows are all counted.

Each micro-batch appends its own pre-aggregated counts, so its cost does not depend on how long
the stream has run. The counts are tagged with the micro-batch ID, so a batch replayed after a crash
is deduplicated on read. Repartitioning by key first lets one shuffle serve both the deduplication
and the sum over micro-batches.

    python -m tallyspark.streaming.timeline stream_progress DATA_DIR OUTPUT --work-dir STATE
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.running_totals import running_totals
from tallyspark.streaming import ITEM_SCHEMA
from tallyspark.streaming.batch_log import BatchLog, Table
from tallyspark.streaming.intake import Feed, process_batches
from tallyspark.streaming.state import claim_work_dir, open_stream

STATE_TABLES = {
    "seconds": Table(
        "batch_time timestamp, items_before long, items_after long",
        {"items_after": "max"},
    ),
    "counts": Table("lowest_threshold long, item long, freq long", {"freq": "sum"}),
}


def batch_sizes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return ``n_items`` for every ``port`` and ``batch_time`` with at least one item."""
    work_dir = claim_work_dir(spark, work_dir, "batch_sizes")

    def write_sizes(batch_df: DataFrame, batch_id: int) -> None:
        sizes = batch_df.groupBy("port", "batch_time").agg(
            F.count("*").alias("n_items")
        )
        sizes.write.mode("append").parquet(f"{work_dir}/sizes/batch_id={batch_id}")

    (
        open_stream(spark, f"{data_dir}/stream_items.parquet", ITEM_SCHEMA)
        .filter(F.col("item").isNotNull())
        .select("port", "batch_time")
        .writeStream.foreachBatch(write_sizes)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return (
        spark.read.parquet(f"{work_dir}/sizes")
        .repartition("port", "batch_time")
        .distinct()
        .groupBy("port", "batch_time")
        .agg(F.sum("n_items").alias("n_items"))
    )


def stream_progress(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Return cumulative item statistics up to and including each ``batch_time``.

    Rows have ``n_items`` and ``n_distinct``, the same counts for [left, right], and ``max_item``.
    An item is first seen at its earliest event time, so a late row corrects the subsequent history.
    """
    work_dir = claim_work_dir(
        spark, work_dir, "stream_progress", interval=(left, right)
    )
    in_range = F.col("item").between(left, right)

    def write_progress(batch_df: DataFrame, batch_id: int) -> None:
        sizes = batch_df.groupBy("batch_time").agg(
            F.count("*").alias("n_items"), F.count_if(in_range).alias("n_in_range")
        )
        sizes.write.mode("append").parquet(f"{work_dir}/sizes/batch_id={batch_id}")
        first_seen = batch_df.groupBy("item").agg(
            F.min("batch_time").alias("batch_time")
        )
        first_seen.write.mode("append").parquet(f"{work_dir}/sightings")

    (
        open_stream(spark, f"{data_dir}/stream_items.parquet", ITEM_SCHEMA)
        .filter(F.col("item").isNotNull())
        .select("batch_time", "item")
        .writeStream.foreachBatch(write_progress)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    sizes = spark.read.parquet(f"{work_dir}/sizes").distinct()
    deltas = (
        spark.read.parquet(f"{work_dir}/sightings")
        .groupBy("item")
        .agg(F.min("batch_time").alias("batch_time"))
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy("batch_time")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.count("item").alias("n_distinct"),
            F.sum("n_in_range").alias("n_in_range"),
            F.count_if(in_range).alias("n_distinct_in_range"),
            F.max("item").alias("max_item"),
        )
    )
    count_cols = ["n_items", "n_distinct", "n_in_range", "n_distinct_in_range"]
    return running_totals(deltas, sums=count_cols, maxima=["max_item"])


def stream_window_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    left: int = 1,
    right: int = 1_000_000_000,
    duration: str = "1 minute",
) -> DataFrame:
    """Aggregate the items in [left, right] per ``port`` and tumbling UTC ``window_start``.

    Each window has ``n_in_range``, ``n_distinct``, the skew ``f2``, and its ``top_item`` with
    ``top_freq``; ties go to the smaller item.
    """
    work_dir = claim_work_dir(
        spark,
        work_dir,
        "stream_window_report",
        interval=(left, right),
        duration=duration,
    )
    window_keys = ["port", "window_start"]

    def write_frequencies(batch_df: DataFrame, batch_id: int) -> None:
        frequencies = batch_df.groupBy(*window_keys, "item").agg(
            F.count("*").alias("freq")
        )
        frequencies.write.mode("append").parquet(
            f"{work_dir}/frequencies/batch_id={batch_id}"
        )

    (
        open_stream(spark, f"{data_dir}/stream_items.parquet", ITEM_SCHEMA)
        .filter(F.col("item").between(left, right))
        .select(
            "port", F.window("batch_time", duration).start.alias("window_start"), "item"
        )
        .writeStream.foreachBatch(write_frequencies)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    # Keep only the smallest item per frequency so that the top item is deterministic.
    freq, n_tied = F.col("freq"), F.col("n_tied")
    return (
        spark.read.parquet(f"{work_dir}/frequencies")
        .repartition(*window_keys, "item")
        .distinct()
        .groupBy(*window_keys, "item")
        .agg(F.sum(freq).alias("freq"))
        .groupBy(*window_keys, "freq")
        .agg(F.count("*").alias("n_tied"), F.min("item").alias("item"))
        .groupBy(*window_keys)
        .agg(
            F.sum(freq * n_tied).alias("n_in_range"),
            F.sum(n_tied).alias("n_distinct"),
            (F.sum(F.pow(freq, 2) * n_tied) / F.pow(F.sum(freq * n_tied), 2)).alias(
                "f2"
            ),
            F.max_by("item", freq).alias("top_item"),
            F.max(freq).alias("top_freq"),
        )
    )


def consume_until(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Sequence[int] = (4_500, 10_000_000),
    idle_seconds: float | None = None,
) -> DataFrame:
    """Consume one-second batches in event-time order until each item ``threshold`` is reached.

    The batch that reaches a threshold is included in full and later ones are excluded, even after a
    restart. Each threshold's row summarizes the included data: ``n_batches``, ``last_batch_time``,
    ``n_items``, ``n_distinct`` and ``max_item``. If the input ended first, ``reached`` is false.

    Ordering applies to the files available when a run starts; later files are processed after them.
    Only files whose time range may contain an included batch are read. If ``idle_seconds`` is set,
    the job waits that long for new files. Item counts for the included batches are stored in
    ``work_dir`` and can be read with ``read_threshold_counts``.
    """
    work_dir = claim_work_dir(
        spark, work_dir, "consume_until", thresholds=sorted(set(thresholds))
    )
    threshold = F.col("threshold")
    all_thresholds = F.explode(F.lit(sorted(set(thresholds))).cast("array<long>"))
    log = BatchLog(spark, work_dir, STATE_TABLES)

    def write_counts(batch_df: DataFrame, attempt: str) -> DataFrame:
        items = batch_df.filter(F.col("item").isNotNull())
        sizes = items.groupBy("batch_time").agg(F.count("*").alias("n_items"))
        items_after = F.col("items_after") + log.n_items
        (
            running_totals(
                sizes.toDF("batch_time", "items_after"), sums=["items_after"]
            )
            .join(sizes, "batch_time")
            .select("batch_time", items_after - F.col("n_items"), items_after)
            .toDF("batch_time", "items_before", "items_after")
            .write.parquet(log.part_dir("seconds", attempt))
        )
        cumulative_counts = log.read("seconds", [attempt])
        cutoff_times = (
            cumulative_counts.withColumn("threshold", all_thresholds)
            .filter(F.col("items_before") < threshold)
            .groupBy("threshold")
            .agg(F.max(F.unix_micros("batch_time")))
            .collect()
        )
        # Store each row once, under the lowest threshold that includes it.
        lowest = F.lit(None).cast("long")
        for limit, cutoff_time in sorted(cutoff_times, reverse=True):
            lowest = F.when(
                F.unix_micros("batch_time") <= cutoff_time, limit
            ).otherwise(lowest)
        grouped = items.groupBy(lowest.alias("lowest_threshold"), "item")
        grouped.agg(F.count("*").alias("freq")).write.parquet(
            log.part_dir("counts", attempt)
        )
        return cumulative_counts.agg(
            F.lit(None).alias("port"),
            F.max("batch_time").alias("batch_time"),
            (F.max("items_after") - log.n_items).alias("n_items"),
            F.count("*").alias("n_rows"),
        )

    process_batches(
        log, Feed(data_dir, "items"), write_counts, max(thresholds), idle_seconds
    )
    included_batches = (
        log.read("seconds")
        .withColumn("threshold", all_thresholds)
        .filter(F.col("items_before") < threshold)
        .groupBy("threshold", "batch_time")
        .agg(F.max("items_after").alias("items_after"))
    )
    included_items = (
        log.read("counts")
        .groupBy("item")
        .agg(F.min("lowest_threshold").alias("lowest_threshold"))
        .withColumn("threshold", all_thresholds)
        .filter(F.col("lowest_threshold") <= threshold)
    )
    return (
        spark.range(1)
        .select(all_thresholds.alias("threshold"))
        .unionByName(included_batches, allowMissingColumns=True)
        .unionByName(included_items, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.count("batch_time").alias("n_batches"),
            F.max("batch_time").alias("last_batch_time"),
            F.zeroifnull(F.max("items_after")).alias("n_items"),
            F.count("item").alias("n_distinct"),
            F.max("item").alias("max_item"),
        )
        .withColumn("reached", F.col("n_items") >= threshold)
    )


def read_threshold_counts(
    spark: SparkSession, work_dir: str, threshold: int
) -> DataFrame:
    """Return the ``freq`` per ``item`` that ``consume_until`` stored for one of its thresholds."""
    return (
        BatchLog(spark, work_dir, STATE_TABLES)
        .read("counts")
        .filter(F.col("lowest_threshold") <= threshold)
        .groupBy("item")
        .agg(F.sum("freq").alias("freq"))
    )


JOBS = (batch_sizes, stream_progress, stream_window_report, consume_until)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Follow an item stream over time.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds stream_items.parquet")
    parser.add_argument("output", help="new folder for the result so far")
    parser.add_argument(
        "--work-dir", help="folder for the job's state; reuse it to resume"
    )
    parser.add_argument("--left", type=int)
    parser.add_argument("--right", type=int)
    parser.add_argument("--duration", help="window length, for example '5 minutes'")
    parser.add_argument("--thresholds", type=int, nargs="+")
    parser.add_argument(
        "--idle-seconds", type=float, help="how long consume_until waits for files"
    )
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
