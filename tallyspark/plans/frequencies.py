"""Exact frequency statistics for captured item streams.

Every job reads ``stream_items`` (port, item) from ``data_dir``. Null items are ignored, duplicate
rows are counted, and a range ``[left, right]`` is inclusive.

    python -m tallyspark.plans.frequencies top_k_items DATA_DIR OUTPUT --k 20 --right 5000
"""

import argparse
import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.workspace import ensure_checkpoint_dir

MAX_ITEM = 2**63 - 1
RANGES_PER_PASS = 2_000
RANKS_PER_BLOCK = 10_000


def second_moment(
    spark: SparkSession, data_dir: str, left: int = 1, right: int = 1_000_000_000
) -> DataFrame:
    """Return ``n_in_range``, the exact ``sum_squares`` of the frequencies, and ``f2``.

    ``f2`` is ``sum_squares / n_in_range ** 2``. It measures skew as the probability that two random
    occurrences are the same item, and is null when no items are in range.
    """
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    # Cast to decimal: squaring a frequency above about three billion overflows a 64-bit integer.
    freq = F.col("freq").cast("decimal(19,0)")
    return (
        items.filter(F.col("item").between(left, right))
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
        .agg(
            F.zeroifnull(F.sum("freq")).alias("n_in_range"),
            F.zeroifnull(F.sum(freq * freq)).alias("sum_squares"),
        )
        .withColumn("f2", F.try_divide("sum_squares", F.pow("n_in_range", 2)))
    )


def top_k_items(
    spark: SparkSession,
    data_dir: str,
    k: int = 1000,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Return the ``k`` most frequent in-range items with their rank (``place``) and ``freq``.

    Ties are broken by ascending item, so the result never exceeds ``k`` rows.
    """
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    sort_order = [F.desc("freq"), F.asc("item")]
    return (
        items.filter(F.col("item").between(left, right))
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
        .orderBy(*sort_order)
        .limit(k)
        .select(
            "item",
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "freq",
        )
    )


def range_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item statistics for each range in ``item_ranges`` (range_id, left_end, right_end).

    Returns ``n_in_range``, ``n_distinct``, ``f2``, ``top_item`` and ``top_freq`` per range. A range
    with a null bound or reversed bounds is treated as empty.

    The range boundaries split the integers into disjoint segments, each fully inside or outside
    any given range. Items are pre-aggregated by segment, so overlapping ranges do not duplicate
    them, and the segment aggregates are then merged per range.
    """
    ensure_checkpoint_dir(spark)
    ranges = spark.read.parquet(f"{data_dir}/item_ranges.parquet")
    valid_ranges = ranges.filter(F.col("left_end") <= F.col("right_end"))
    frequencies = (
        spark.read.parquet(f"{data_dir}/stream_items.parquet")
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
    )

    # Every task needs the split points, so process the ranges in batches to bound their number.
    n_passes = max(math.ceil(valid_ranges.count() / RANGES_PER_PASS), 1)
    if n_passes > 1:
        frequencies = frequencies.checkpoint()
    # Start with a placeholder row per range so that empty ranges stay in the result.
    partial_stats = ranges.select("range_id")
    for batch_id in range(n_passes):
        batch = valid_ranges.filter(
            F.pmod(F.xxhash64("range_id"), n_passes) == batch_id
        )
        bounds = batch.select("left_end", "right_end").collect()
        splits = sorted(
            {x for left, right in bounds for x in (left, right + 1) if x <= MAX_ITEM}
        )
        # Send the split points to the JVM as one JSON literal to avoid thousands of Py4J calls.
        split_array = F.from_json(F.lit(json.dumps(splits)), "array<long>")

        # Binary search: an item's segment index is the number of split points at or below it.
        segment = F.col("segment")
        binned = frequencies.withColumn("segment", F.lit(0))
        for bit in reversed(range(len(splits).bit_length())):
            go_right = F.get(split_array, segment + (2**bit - 1)) <= F.col("item")
            binned = binned.withColumn(
                "segment", segment + F.when(go_right, 2**bit).otherwise(0)
            )
        segments = binned.groupBy("segment").agg(
            F.sum("freq").alias("n_in_range"),
            F.count("*").alias("n_distinct"),
            F.sum(F.pow("freq", 2)).alias("squares"),
            F.min(F.struct((-F.col("freq")).alias("minus_freq"), "item")).alias("top"),
        )

        # A range ending at MAX_ITEM has no closing split point, so it extends to the last segment.
        first = F.array_position(split_array, F.col("left_end"))
        last = F.array_position(split_array, F.try_add("right_end", F.lit(1))) - 1
        indices = F.sequence(first, F.coalesce(last, F.lit(len(splits))))
        partial_stats = partial_stats.unionByName(
            batch.select("range_id", F.explode(indices).alias("segment")).join(
                segments, "segment"
            ),
            allowMissingColumns=True,
        )

    return partial_stats.groupBy("range_id").agg(
        F.zeroifnull(F.sum("n_in_range")).alias("n_in_range"),
        F.zeroifnull(F.sum("n_distinct")).alias("n_distinct"),
        (F.sum("squares") / F.pow(F.sum("n_in_range"), 2)).alias("f2"),
        F.min("top")["item"].alias("top_item"),
        (-F.min("top")["minus_freq"]).alias("top_freq"),
    )


def item_skew_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ln(freq) = ``intercept`` - ``exponent`` * ln(rank) to the distinct items of each port.

    A larger Zipf exponent allows a smaller count sketch. The coefficients and ``r2`` are null for a
    port whose ``n_distinct`` items all have the same frequency.
    """
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    # Tied items take consecutive ranks in any order, so only each port's distinct frequencies need
    # sorting. With n items there are at most sqrt(2n) of them.
    rank_window = Window.partitionBy("port").orderBy(F.desc("freq"))
    tie_groups = (
        items.filter(F.col("item").isNotNull())
        .groupBy("port", "item")
        .agg(F.count("*").alias("freq"))
        .groupBy("port", "freq")
        .agg(F.count("*").alias("n_tied"))
        .withColumn("last_rank", F.sum("n_tied").over(rank_window))
    )
    # Most items occur once, which skews the tie groups. Generate ranks in blocks across partitions.
    last_rank = F.col("last_rank")
    start = F.col("start")
    block_starts = F.sequence(
        last_rank - F.col("n_tied") + 1, last_rank, F.lit(RANKS_PER_BLOCK)
    )
    ranks = F.sequence(start, F.least(start + RANKS_PER_BLOCK - 1, last_rank))
    ranked_frequencies = (
        tie_groups.withColumn("start", F.explode(block_starts))
        .repartition(spark.sparkContext.defaultParallelism, "port", "start")
        .select("port", "freq", F.explode(ranks).alias("rank"))
    )

    log_freq, log_rank = F.ln("freq"), F.ln("rank")
    has_variance = F.min("freq") < F.max("freq")
    return ranked_frequencies.groupBy("port").agg(
        F.count("*").alias("n_distinct"),
        F.when(has_variance, -F.regr_slope(log_freq, log_rank)).alias("exponent"),
        F.when(has_variance, F.regr_intercept(log_freq, log_rank)).alias("intercept"),
        F.when(has_variance, F.regr_r2(log_freq, log_rank)).alias("r2"),
    )


JOBS = (second_moment, top_k_items, range_statistics, item_skew_fit)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Compute exact item statistics.", argument_default=argparse.SUPPRESS
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds stream_items.parquet")
    parser.add_argument("output", help="new folder for the result")
    for option in ("--k", "--left", "--right"):
        parser.add_argument(option, type=int)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
