"""Item stream summaries whose state size is independent of the stream length.

Every job reads ``stream_items``, ignores null items and counts all duplicate rows. Count sketches
are read directly from Spark's state store. The other summaries have state that only Spark can
decode, so each micro-batch appends its updated rows and readers select the latest version.

    python -m tallyspark.streaming.summaries count_sketch DATA_DIR OUTPUT --work-dir STATE
"""

import argparse
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.count_sketch import (
    PolynomialHashes,
    SeededHashes,
    build_sketch,
    sketched_second_moment,
)
from tallyspark.streaming import ITEM_SCHEMA
from tallyspark.streaming.counts import stream_items_in_range
from tallyspark.streaming.state import (
    add_run_options,
    claim_work_dir,
    run_stateful_aggregation,
    open_stream,
    run_query,
)

# 2^15 HyperLogLog registers take 32 KiB and have a standard error of 0.6%.
REGISTER_BITS = 15

# A KLL sketch of this size takes under 400 KiB. Its error on the fraction of items in a range is
# at most 0.03% with 99% confidence, and sampling it at this many quantiles adds 0.025%.
QUANTILE_SKETCH_SIZE = 16_384
N_QUANTILES = 4_000
RANGES_PER_BLOCK = 10_000


def append_versions(
    agg_df: DataFrame, work_dir: str, mode: str, **run_options
) -> DataFrame:
    """Run a streaming aggregation and return every emitted row with its ``batch_id``."""
    table_path = f"{work_dir}/summaries"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").parquet(f"{table_path}/batch_id={batch_id}")

    writer = agg_df.writeStream.outputMode(mode).foreachBatch(write_batch)
    run_query(
        writer.option("checkpointLocation", f"{work_dir}/checkpoint"), **run_options
    )
    return agg_df.sparkSession.read.parquet(table_path)


def count_sketch(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    width: int = 1024,
    left: int = 1,
    right: int = 1_000_000_000,
    **run_options,
) -> DataFrame:
    """Return a dense count sketch of the items in [left, right], built with ``sketch_hashes``."""
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")
    hashes = PolynomialHashes.from_table(coefficients, width)
    work_dir = claim_work_dir(
        spark, work_dir, "count_sketch", hashes=hashes, interval=(left, right)
    )
    sketch = build_sketch(stream_items_in_range(spark, data_dir, left, right), hashes)
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("bucket")
    return (
        run_stateful_aggregation(sketch, work_dir, **run_options)
        .unionByName(
            coefficients.select("sketch_row", all_buckets), allowMissingColumns=True
        )
        .groupBy("sketch_row", "bucket")
        .agg(F.zeroifnull(F.sum("counter")).alias("counter"))
    )


def estimate_second_moment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    depth: int = 9,
    width: int = 4096,
    left: int = 1,
    right: int = 1_000_000_000,
    seed: int = 0,
    **run_options,
) -> DataFrame:
    """Return the exact ``n_in_range`` and a count sketch's ``f2_estimate`` (null if no items)."""
    hashes = SeededHashes(depth, width, seed)
    work_dir = claim_work_dir(
        spark, work_dir, "estimate_second_moment", hashes=hashes, interval=(left, right)
    )
    cells = build_sketch(stream_items_in_range(spark, data_dir, left, right), hashes)
    sketch = run_stateful_aggregation(cells, work_dir, **run_options)
    return sketched_second_moment(sketch).withColumnRenamed("n_items", "n_in_range")


def approx_distinct_items(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **run_options
) -> DataFrame:
    """Return the exact ``n_items`` and a HyperLogLog ``est_distinct`` for each ``port``.

    ``est_distinct_all`` comes from the union of the ports' sketches, so an item seen on multiple
    ports is counted once.
    """
    work_dir = claim_work_dir(spark, work_dir, "approx_distinct_items")
    by_port = (
        open_stream(spark, f"{data_dir}/stream_items.parquet", ITEM_SCHEMA)
        .filter(F.col("item").isNotNull())
        .groupBy("port")
        .agg(
            F.count("*").alias("n_items"),
            F.hll_sketch_agg("item", REGISTER_BITS).alias("sketch"),
        )
    )
    sketches = (
        append_versions(by_port, work_dir, "update", **run_options)
        .groupBy("port")
        .agg(
            F.max("n_items").alias("n_items"),
            F.max_by("sketch", "batch_id").alias("sketch"),
        )
    )
    global_estimate = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    return sketches.select(
        "port",
        "n_items",
        F.hll_sketch_estimate("sketch").alias("est_distinct"),
        global_estimate.scalar().alias("est_distinct_all"),
    )


def stream_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    share: float = 0.002,
    left: int = 1,
    right: int = 1_000_000_000,
    **run_options,
) -> DataFrame:
    """Return items that make up at least ``share`` of the ``n_in_range`` items in [left, right].

    For any input order and batching, every heavy hitter is reported, no item below 3/4 of ``share``
    is reported, and the error in ``est_freq`` is at most ``share / 8`` of ``n_in_range``.

    The state is the Misra-Gries summary behind Spark's ``approx_top_k``. With m counters, its
    error stays below 3 / m of the stream length. Only summaries are shuffled, never raw items.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share}")
    work_dir = claim_work_dir(
        spark, work_dir, "stream_heavy_hitters", share=share, interval=(left, right)
    )
    n_candidates = F.lit(math.ceil(2 / share))
    n_counters = F.lit(math.ceil(24 / share))
    candidates = F.call_function(
        "approx_top_k", F.col("item"), n_candidates, n_counters
    )
    summary = stream_items_in_range(spark, data_dir, left, right).agg(
        F.count("*").alias("n_in_range"), candidates.alias("candidates")
    )
    return (
        append_versions(summary, work_dir, "complete", **run_options)
        .orderBy(F.desc("batch_id"))
        .limit(1)
        .select(F.inline("candidates").alias("item", "est_freq"), "n_in_range")
        .filter(F.col("est_freq") >= F.col("n_in_range") * (share * 7 / 8))
    )


def summarize_ranks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **run_options
) -> DataFrame:
    """Return the exact ``n_items`` and a quantile ``sketch`` of the items for each ``port``.

    Uses a KLL sketch (Karnin, Lang and Liberty, 2016). Unlike ``percentile_approx``, it preserves
    64-bit items instead of rounding them to doubles. It is randomized and cannot be seeded.
    """
    work_dir = claim_work_dir(
        spark, work_dir, "summarize_ranks", size=QUANTILE_SKETCH_SIZE
    )
    sketch = F.kll_sketch_agg_bigint("item", QUANTILE_SKETCH_SIZE)
    by_port = (
        open_stream(spark, f"{data_dir}/stream_items.parquet", ITEM_SCHEMA)
        .filter(F.col("item").isNotNull())
        .groupBy("port")
        .agg(F.count("*").alias("n_items"), sketch.alias("sketch"))
    )
    # A replayed batch leaves two valid but different sketches, so select one deterministically.
    return (
        append_versions(by_port, work_dir, "update", **run_options)
        .groupBy("port")
        .agg(F.max(F.struct("n_items", "sketch")).alias("latest"))
        .select("port", "latest.*")
    )


def estimate_range_lengths(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``est_in_range`` per port and ``range_id``, given ``summarize_ranks`` sketches.

    ``left_end`` and ``right_end`` are inclusive. A range with a null bound or reversed bounds has
    0 items. Ranges are hashed into blocks, and every port's quantiles are replicated to each block.
    """
    midpoints = F.lit([(i + 0.5) / N_QUANTILES for i in range(N_QUANTILES)])
    n_blocks = max(math.ceil(ranges.count() / RANGES_PER_BLOCK), 1)
    quantiles_by_block = sketches.select(
        "port",
        "n_items",
        F.kll_sketch_get_quantile_bigint("sketch", midpoints).alias("quantiles"),
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def bisect_quantiles(pred: Callable[[Column], Column]) -> Column:
        """Count the leading quantiles that satisfy ``pred``, using binary search."""
        steps = F.lit([2**bit for bit in reversed(range(N_QUANTILES.bit_length()))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(
                pred(F.get("quantiles", n + step - 1)), n + step
            ).otherwise(n),
        )

    left = F.col("left_end")
    right = F.col("right_end")
    n_inside = bisect_quantiles(lambda q: q <= right) - bisect_quantiles(
        lambda q: q < left
    )
    share = F.when(left <= right, n_inside / N_QUANTILES).otherwise(0)
    estimate = F.round(share * F.col("n_items"))
    return (
        ranges.withColumn("block", F.pmod(F.hash("range_id"), n_blocks))
        .join(quantiles_by_block, "block")
        .select(
            "port", "range_id", "n_items", estimate.cast("long").alias("est_in_range")
        )
    )


def stream_range_estimates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **run_options
) -> DataFrame:
    """Estimate each feed's item count per range in ``item_ranges``, within 0.1% of its ``n_items``.

    The sketches do not depend on the ranges, so new ranges can be queried at any time.
    """
    sketches = summarize_ranks(spark, data_dir, work_dir, **run_options)
    return estimate_range_lengths(
        sketches, spark.read.parquet(f"{data_dir}/item_ranges.parquet")
    )


JOBS = (
    count_sketch,
    estimate_second_moment,
    approx_distinct_items,
    stream_heavy_hitters,
    stream_range_estimates,
)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Summarize a stream in fixed space.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds stream_items.parquet")
    parser.add_argument("output", help="new folder for the result so far")
    add_run_options(parser)
    for option in ("--depth", "--width", "--left", "--right", "--seed"):
        parser.add_argument(option, type=int)
    parser.add_argument("--share", type=float)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
