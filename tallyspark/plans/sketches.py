"""Build, store, merge, query and tune count sketches of captured item streams.

Every job reads ``stream_items`` (port, batch_time, item) from ``data_dir``. Null items are
ignored, duplicate rows are counted, and a range ``[left, right]`` is inclusive.

Jobs with a ``seed`` use seeded hash functions. The others use the shared coefficients in
``sketch_hashes``, one row per sketch row, so their sketches can be stored, merged and compared.

    python -m tallyspark.plans.sketches sketch_merge DATA_DIR OUTPUT --store-dir STORE
"""

import argparse
import math
from collections.abc import Sequence
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.count_sketch import (
    COEFFICIENTS,
    HASH_PRIME,
    PolynomialHashes,
    SeededHashes,
    build_sketch,
    add_sketch_coordinates,
    add_frequency_estimates,
)
from tallyspark.workspace import ensure_checkpoint_dir, new_work_dir_path

# Target block size for pairwise port comparisons, in sketch cells, with a cap on ports per block.
CELLS_PER_BLOCK = 2_000_000
MAX_PORTS_PER_BLOCK = 256

# Default boundary between the earlier and later periods.
SPLIT_TIME = datetime(2025, 3, 4, 10, 30, tzinfo=timezone.utc)


def sketch_coordinates(
    spark: SparkSession,
    data_dir: str,
    width: int = 1024,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Return the ``bucket`` and ``sign`` of every distinct in-range ``item`` per ``sketch_row``."""
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")
    distinct_items = (
        items.where(F.col("item").between(left, right)).select("item").distinct()
    )
    return add_sketch_coordinates(
        distinct_items, PolynomialHashes.from_table(coefficients, width)
    )


def estimate_frequencies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    width: int = 1024,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Store a sketch of the in-range items, then query it for each row of ``item_lookups``."""
    store_dir = store_dir or new_work_dir_path(spark, "estimate_frequencies")
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")
    lookups = spark.read.parquet(f"{data_dir}/item_lookups.parquet")

    hashes = PolynomialHashes.from_table(coefficients, width)
    sketch = build_sketch(items.where(F.col("item").between(left, right)), hashes)
    sketch.write.parquet(f"{store_dir}/counters")
    settings = {
        "width": F.lit(width),
        "left_end": F.lit(left),
        "right_end": F.lit(right),
    }
    coefficients.withColumns(settings).write.parquet(f"{store_dir}/settings")
    return query_stored_sketch(lookups.select("lookup_id", "item"), store_dir)


def query_stored_sketch(lookups: DataFrame, store_dir: str) -> DataFrame:
    """Add ``est_freq`` for each ``item``, using only the files written by ``estimate_frequencies``.

    The estimate is null for items outside the range the sketch was built on.
    """
    spark = lookups.sparkSession
    sketch = spark.read.parquet(f"{store_dir}/counters")
    settings = spark.read.parquet(f"{store_dir}/settings")
    width, left, right = settings.select("width", "left_end", "right_end").first()
    return add_frequency_estimates(
        lookups, sketch, PolynomialHashes.from_table(settings, width)
    ).withColumn(
        "est_freq", F.when(F.col("item").between(left, right), F.col("est_freq"))
    )


def sketch_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    width: int = 1024,
    period: str = "10 minutes",
) -> DataFrame:
    """Store one sketch per ``port`` and UTC ``period``, then merge them into one per port."""
    store_dir = store_dir or new_work_dir_path(spark, "sketch_merge")
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")

    hashes = PolynomialHashes.from_table(coefficients, width)
    windowed_items = items.withColumn(
        "period_start", F.window("batch_time", period).start
    )
    # Denormalize the width and coefficients into every cell; Parquet compression makes this cheap.
    (
        build_sketch(windowed_items, hashes, ["port", "period_start"])
        .join(F.broadcast(coefficients), "sketch_row")
        .withColumns({"width": F.lit(width), "depth": F.lit(len(hashes.rows))})
        .write.parquet(store_dir)
    )
    return merge_sketches(spark.read.parquet(store_dir))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Sum stored sketches per ``port`` and return the cells with a nonzero ``counter``.

    ``sketches`` may come from several runs of ``sketch_merge``. Raises ``ValueError`` if they
    differ in shape or hash coefficients, because they would map items to different cells.
    """
    depth, n_shapes, n_hashes = (
        sketches.select("width", "depth", "sketch_row", *COEFFICIENTS)
        .distinct()
        .agg(F.max("depth"), F.count_distinct("width", "depth"), F.count("*"))
        .first()
    )
    # Every sketch stores all of its rows, so mismatched coefficients make n_hashes exceed depth.
    if n_shapes > 1 or n_hashes > (depth or 0):
        raise ValueError(
            "cannot merge sketches whose width, depth or coefficients differ"
        )
    return (
        sketches.groupBy("port", "sketch_row", "bucket")
        .agg(F.sum("counter").alias("counter"))
        .where(F.col("counter") != 0)
    )


def sketch_join_size(
    spark: SparkSession, data_dir: str, depth: int = 9, width: int = 4096, seed: int = 0
) -> DataFrame:
    """Estimate the cardinality of a join on ``item`` between the streams of each pair of ports.

    ``est_join_size`` is the median over sketch rows of the two ports' dot product, and ``n_a`` and
    ``n_b`` are the exact stream lengths. Ports are hash-partitioned into bounded blocks, and each
    block pair is computed by matrix multiplication in one task, avoiding joins on items or cells.
    """
    ensure_checkpoint_dir(spark)
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    cells = F.collect_list(F.struct("bucket", "counter"))
    sketch_rows = (
        build_sketch(
            items.dropna(subset="port"), SeededHashes(depth, width, seed), ["port"]
        )
        .groupBy("port", "sketch_row")
        .agg(F.sum("n_items").alias("n_items"), cells.alias("cells"))
        .select("port", "sketch_row", "n_items", "cells.bucket", "cells.counter")
        .checkpoint()
    )

    def estimate_join_sizes(block_pair: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        ports = pdf[pdf["sketch_row"] == 0].sort_values("port")
        port, block, n_items = (
            ports[name].to_numpy() for name in ("port", "block", "n_items")
        )
        counters = np.zeros((depth, len(port), width))
        for row in pdf.itertuples():
            counters[row.sketch_row, np.searchsorted(port, row.port), row.bucket] = (
                row.counter
            )
        estimates = np.median(counters @ counters.transpose(0, 2, 1), axis=0)
        a, b = np.nonzero(
            np.triu((block[:, None] != block) | (block_pair[0] == block_pair[1]), k=1)
        )
        columns = [port[a], port[b], n_items[a], n_items[b], estimates[a, b]]
        return pd.DataFrame(dict(enumerate(columns)))

    ports_per_block = min(
        math.ceil(CELLS_PER_BLOCK / (depth * width)), MAX_PORTS_PER_BLOCK
    )
    n_blocks = sketch_rows.count() // (depth * ports_per_block) + 1
    block_cols = ["block", "other_block"]
    schema = "port_a long, port_b long, n_a long, n_b long, est_join_size double"
    return (
        sketch_rows.withColumn("block", F.pmod(F.xxhash64("port"), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .groupBy(
            F.least(*block_cols).alias("low"), F.greatest(*block_cols).alias("high")
        )
        .applyInPandas(estimate_join_sizes, schema)
    )


def sketch_heavy_changes(
    spark: SparkSession,
    data_dir: str,
    split_time: datetime = SPLIT_TIME,
    share: float = 0.1,
    depth: int = 9,
    seed: int = 0,
) -> DataFrame:
    """Return the items whose frequency changed most at ``split_time``, with their ``est_change``.

    Let L be the L2 norm of all changes. With high probability, every change of at least
    ``share * L`` is reported, none below ``share * L / 2`` is, and the estimation error is at most
    ``share * L / 4``.

    Weighting earlier rows by -1 gives the later period's sketch minus the earlier one's. A second
    scan queries this sketch for every row, which avoids shuffling the full set of distinct items.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share}")
    ensure_checkpoint_dir(spark)
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet").where(
        F.col("item").isNotNull()
    )

    # At this width, one sketch row's error exceeds share * L / 4 with probability at most 1/20.
    hashes = SeededHashes(depth, math.ceil(20 / (share / 4) ** 2), seed)
    period_sign = F.when(F.col("batch_time") >= split_time, 1).otherwise(-1)
    diff_sketch = (
        build_sketch(items, hashes, weight=period_sign).drop("n_items").checkpoint()
    )
    l2_norm = (
        diff_sketch.groupBy("sketch_row")
        .agg(F.sum(F.pow("counter", 2)).alias("squares"))
        .agg(F.sqrt(F.median("squares")))
        .first()[0]
    )
    # The threshold is midway between the changes that must be reported and those that must not.
    return (
        add_frequency_estimates(items.select("item"), diff_sketch, hashes)
        .withColumnRenamed("est_freq", "est_change")
        .where(F.abs("est_change") > 0.75 * share * (l2_norm or 0))
        .distinct()
    )


def learned_sketch_frequencies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    split_time: datetime = SPLIT_TIME,
    k: int = 100,
    width: int = 1024,
) -> DataFrame:
    """Store the top ``k`` heavy hitters before ``split_time``, then estimate later frequencies.

    See Hsu, Indyk, Katabi and Vakilian, "Learning-based frequency estimation algorithms" (2019).
    """
    store_dir = store_dir or new_work_dir_path(spark, "learned_sketch_frequencies")
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet").where(
        F.col("item").isNotNull()
    )
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")
    (
        items.where(F.col("batch_time") < split_time)
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
        .orderBy(F.desc("freq"), "item")
        .limit(k)
        .write.parquet(store_dir)
    )
    return estimate_excluding_heavy_hitters(
        items.where(F.col("batch_time") >= split_time),
        spark.read.parquet(store_dir),
        PolynomialHashes.from_table(coefficients, width),
    )


def estimate_excluding_heavy_hitters(
    items: DataFrame, heavy_hitters: DataFrame, hashes: PolynomialHashes
) -> DataFrame:
    """Return each distinct ``item`` with ``predicted_heavy``, ``freq`` and ``est_freq``.

    The ``heavy_hitters`` are counted exactly and excluded from the sketch, where hash collisions
    with them would distort the estimates of other items.
    """
    ensure_checkpoint_dir(items.sparkSession)
    is_heavy = F.col("predicted_heavy")
    frequencies = (
        items.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
        .join(
            heavy_hitters.select("item", F.lit(True).alias("predicted_heavy")),
            "item",
            "left",
        )
        .select("item", is_heavy.isNotNull().alias("predicted_heavy"), "freq")
        .checkpoint()
    )
    sketch = build_sketch(
        frequencies.where(~is_heavy), hashes, weight=F.col("freq")
    ).checkpoint()
    return add_frequency_estimates(frequencies, sketch, hashes).withColumn(
        "est_freq", F.when(is_heavy, F.col("freq")).otherwise(F.col("est_freq"))
    )


def sketch_error_by_frequency(
    spark: SparkSession,
    data_dir: str,
    width: int = 1024,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Summarize the sketch's errors per ``band`` of true frequency: 1 to 9, 10 to 99 and so on."""
    ensure_checkpoint_dir(spark)
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")

    hashes = PolynomialHashes.from_table(coefficients, width)
    items_in_range = items.where(F.col("item").between(left, right))
    sketch = build_sketch(items_in_range, hashes).checkpoint()
    frequencies = items_in_range.groupBy("item").agg(F.count("*").alias("freq"))

    # Counting digits is exact, whereas log10 may round up just below a power of ten.
    band = F.pow(10, F.length(F.col("freq").cast("string")) - 1).cast("long")
    abs_error = F.abs(F.col("freq") - F.col("est_freq"))
    return (
        add_frequency_estimates(frequencies, sketch, hashes)
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("n_distinct"),
            F.avg(abs_error).alias("avg_abs_err"),
            F.max(abs_error).alias("max_abs_err"),
            F.avg(abs_error / F.col("freq")).alias("avg_rel_err"),
        )
    )


def top_item_errors(
    frequencies: DataFrame, hashes: PolynomialHashes, widths: Sequence[int], k: int
) -> DataFrame:
    """Return the top ``k`` items' ``avg_rel_err`` per ``sketch_depth`` and ``sketch_width``.

    The sketch is built only once, at the width of ``hashes``, a common multiple of ``widths``.
    Narrower sketches are derived by summing counters by bucket modulo the target width, and a
    sketch of depth d by taking the first d rows.
    """
    width_col = F.explode(F.lit(sorted(set(widths))))
    remapped_bucket = F.col("bucket") % F.col("sketch_width")
    top_k_cells = (
        add_sketch_coordinates(
            frequencies.orderBy(F.desc("freq"), "item").limit(k), hashes
        )
        .withColumn("sketch_width", width_col)
        .withColumn("bucket", remapped_bucket)
    )
    depth_window = Window.partitionBy("sketch_width", "item").orderBy("sketch_row")
    return (
        build_sketch(frequencies, hashes, weight=F.col("freq"))
        .withColumn("sketch_width", width_col)
        .withColumn("bucket", remapped_bucket)
        .join(top_k_cells, ["sketch_width", "sketch_row", "bucket"])
        .groupBy("sketch_width", "item", "freq", "sketch_row")
        .agg(F.sum(F.col("sign") * F.col("counter")).alias("vote"))
        .withColumn("sketch_depth", F.row_number().over(depth_window))
        .withColumn("est_freq", F.percentile("vote", 0.5).over(depth_window))
        .groupBy("sketch_depth", "sketch_width")
        .agg(
            F.avg(F.abs(F.col("freq") - F.col("est_freq")) / F.col("freq")).alias(
                "avg_rel_err"
            )
        )
    )


def sketch_tradeoff_sweep(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (64, 256, 1024, 4096),
    k: int = 20,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Measure accuracy for every ``sketch_width`` and every ``sketch_depth`` up to the full depth.

    Returns ``avg_rel_err`` over the ``k`` most frequent items, ``f2_estimate`` and the exact
    ``f2``; all are null when no items are in range. The whole grid takes one pass over the items.
    """
    if min(widths) < 1:
        raise ValueError(f"widths must be at least 1, got {widths}")
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")

    hashes = PolynomialHashes.from_table(
        coefficients, min(math.lcm(*widths), HASH_PRIME)
    )
    frequencies = (
        items.where(F.col("item").between(left, right))
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
    )
    width_col = F.explode(F.lit(sorted(set(widths))))
    row_sum_squares = (
        build_sketch(frequencies, hashes, weight=F.col("freq"))
        .withColumn("sketch_width", width_col)
        .groupBy("sketch_width", "sketch_row", F.col("bucket") % F.col("sketch_width"))
        .agg(F.sum("counter").alias("counter"))
        .groupBy("sketch_width", "sketch_row")
        .agg(F.sum(F.pow("counter", 2)).alias("squares"))
    )

    depth_window = Window.partitionBy("sketch_width").orderBy("sketch_row")
    n_squared = frequencies.agg(F.pow(F.sum("freq"), 2)).scalar()
    exact_sum_squares = frequencies.agg(F.sum(F.pow("freq", 2))).scalar()
    shape_cols = ["sketch_depth", "sketch_width"]
    return (
        coefficients.withColumn("sketch_width", width_col)
        .join(row_sum_squares, ["sketch_width", "sketch_row"], "left")
        .withColumn("sketch_depth", F.row_number().over(depth_window))
        .withColumn("squares", F.percentile("squares", 0.5).over(depth_window))
        .join(top_item_errors(frequencies, hashes, widths, k), shape_cols, "left")
        .select(
            *shape_cols,
            "avg_rel_err",
            (exact_sum_squares / n_squared).alias("f2"),
            (F.col("squares") / n_squared).alias("f2_estimate"),
        )
    )


def top_k_relative_error(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (1024,),
    k: int = 20,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Return the ``avg_rel_err`` of the ``k`` most frequent items per ``sketch_width``.

    The sketches use all rows of ``sketch_hashes``. The result is empty when no items are in range.
    """
    if min(widths) < 1:
        raise ValueError(f"widths must be at least 1, got {widths}")
    items = spark.read.parquet(f"{data_dir}/stream_items.parquet")
    coefficients = spark.read.parquet(f"{data_dir}/sketch_hashes.parquet")

    hashes = PolynomialHashes.from_table(
        coefficients, min(math.lcm(*widths), HASH_PRIME)
    )
    frequencies = (
        items.where(F.col("item").between(left, right))
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
    )
    errors = top_item_errors(frequencies, hashes, widths, k)
    return errors.where(F.col("sketch_depth") == len(hashes.rows)).drop("sketch_depth")


def sketch_width_search(
    spark: SparkSession,
    data_dir: str,
    target: float = 0.01,
    widths: Sequence[int] = tuple(2**power for power in range(4, 17)),
    k: int = 20,
    left: int = 1,
    right: int = 1_000_000_000,
) -> DataFrame:
    """Return the ``widths`` up to and including the smallest with ``avg_rel_err <= target``.

    All widths are evaluated in one pass over the items, which costs less than two separate runs.
    """
    preceding_window = Window.orderBy("sketch_width").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        top_k_relative_error(spark, data_dir, widths, k, left, right)
        .withColumn("meets_target", F.col("avg_rel_err") <= target)
        .withColumn("n_met_before", F.count_if("meets_target").over(preceding_window))
        .where(F.col("n_met_before") == 0)
        .drop("n_met_before")
    )


JOBS = (
    sketch_coordinates,
    estimate_frequencies,
    sketch_merge,
    sketch_join_size,
    sketch_heavy_changes,
    learned_sketch_frequencies,
    sketch_error_by_frequency,
    sketch_tradeoff_sweep,
    top_k_relative_error,
    sketch_width_search,
)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Build, query or tune count sketches.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds the job's tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--store-dir", help="new folder for what the job stores for later use"
    )
    for option in ("--depth", "--width", "--k", "--left", "--right", "--seed"):
        parser.add_argument(option, type=int)
    parser.add_argument("--widths", type=int, nargs="+")
    parser.add_argument("--share", type=float)
    parser.add_argument("--target", type=float)
    parser.add_argument("--period", help="for example '1 hour'")
    parser.add_argument(
        "--split-time", type=datetime.fromisoformat, help="ISO time with offset"
    )
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
