"""Ingestion and reporting jobs for raw feeds of one integer per line.

``source``, ``source_format`` and ``port`` identify a capture, a directory of text files or a
socket; see ``intake``. Lines that do not parse as a single 64-bit integer are quarantined, or fail
the job in strict mode.

    python -m tallyspark.streaming.feeds distinct HOST 8888 --source-format socket
    python -m tallyspark.streaming.feeds sketch DEPTH WIDTH LEFT RIGHT K SOURCE [PORT]
    python -m tallyspark.streaming.feeds cells DEPTH WIDTH LEFT RIGHT SOURCE [PORT] --follow
    python -m tallyspark.streaming.feeds ingest DATA_DIR --work-dir STATE
"""

import argparse
import logging
import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.parsing import parse_item
from tallyspark.operators.count_sketch import (
    Hashes,
    PolynomialHashes,
    SeededHashes,
    build_sketch,
    sketched_second_moment,
    add_sketch_coordinates,
)
from tallyspark.operators.running_totals import find_threshold_time
from tallyspark.streaming import LINE_SCHEMA
from tallyspark.streaming.batch_log import BatchLog, LogEntry, Table
from tallyspark.streaming.intake import (
    LINE_FORMATS,
    LIVE_THRESHOLD,
    Feed,
    logger,
    process_batches,
)
from tallyspark.streaming.state import claim_work_dir, open_stream
from tallyspark.workspace import ensure_checkpoint_dir, has_part_file, new_work_dir_path

# Reports are always written in full. The top items are also printed if k is within this limit.
MAX_PRINTED_K = 20
MAX_PRINTED_ROWS = 1_000

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_PUSHED_RANK = 1_000
RANKING_SALTS = 1_000

LINE_COUNTS = Table(
    "port long, batch_time timestamp, line string, item long, freq long",
    {"batch_time": "max", "freq": "sum"},
)
CELL_SCHEMA = "port long, sketch_row long, bucket int, counter long, n_items long"


def classify_lines(lines: DataFrame, strict: bool) -> DataFrame:
    """Add ``item`` and ``status`` (valid or rejected); only rejected rows keep their ``line``."""
    is_valid = F.col("item").isNotNull()
    parse_error = F.raise_error(
        F.format_string("malformed line on port %d: %s", "port", "line")
    )
    status = F.when(is_valid, "valid").otherwise(parse_error if strict else "rejected")
    return (
        lines.withColumn("item", parse_item(F.col("line")))
        .withColumn("status", status)
        .withColumn("line", F.when(~is_valid, F.col("line")))
    )


def read_item_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse ``stream_lines``, append the rows to a table, and return the valid, typed items.

    Valid and quarantined rows are the two ``status`` partitions of the ``lines`` table. A single
    sink commits both, so a restart cannot drop or duplicate rows in either.
    """
    work_dir = claim_work_dir(spark, work_dir, "read_item_stream")
    lines = open_stream(spark, f"{data_dir}/stream_lines.parquet", LINE_SCHEMA)
    parsed = classify_lines(lines, strict)
    (
        parsed.writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work_dir}/lines")
        .awaitTermination()
    )
    return (
        spark.read.schema(parsed.schema)
        .parquet(f"{work_dir}/lines")
        .filter(F.col("status") == "valid")
        .select("record_id", "port", "batch_time", "item")
    )


def count_lines(lines: DataFrame, strict: bool, by_second: bool = False) -> DataFrame:
    """Return each port's classified lines with their ``freq`` and their latest ``batch_time``.

    Lines are aggregated before parsing, so a hot key is parsed only once per group.
    """
    line_counts = (
        lines.groupBy("port", "line", *(["batch_time"] if by_second else []))
        .agg(F.count("*").alias("freq"), F.max("batch_time").alias("latest"))
        .select("port", F.col("latest").alias("batch_time"), "line", "freq")
    )
    return classify_lines(line_counts, strict)


def line_feed(source: str, source_format: str, port: int | None) -> Feed:
    if source_format not in LINE_FORMATS:
        raise ValueError(
            f"the source must be one of {LINE_FORMATS}, got {source_format}"
        )
    return Feed(source, source_format, port)


def consume_feed(
    spark: SparkSession,
    source: str,
    source_format: str = "capture",
    port: int | None = None,
    work_dir: str | None = None,
    threshold: int | None = None,
    idle_seconds: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the lines of a feed, and return ``port``, ``item`` and ``freq``.

    Rejected lines are counted under a null item and are available from ``read_quarantine``. With
    ``idle_seconds``, the feed is processed in one-second micro-batches until it has been idle for
    that long; otherwise only the currently available data is processed.

    With ``threshold``, the result ends with the one-second batch in which the item count across all
    ports reaches it. The remaining backlog is left unread for a run with a higher threshold.

    Each batch's timestamp and size are recorded in the commit log; see ``read_batch_sizes``. Reuse
    ``work_dir`` to resume, which reads only a few files regardless of the number of batches.
    """
    feed = line_feed(source, source_format, port)
    by_second = source_format == "capture" and threshold is not None
    work_dir = claim_work_dir(
        spark,
        work_dir,
        "feed",
        source_format=source_format,
        port=port,
        by_second=by_second,
    )
    log = BatchLog(spark, work_dir, {"counts": LINE_COUNTS})

    def write_counts(lines: DataFrame, attempt: str) -> DataFrame:
        observation = Observation()
        metrics = [
            F.sum(F.when(F.col("status") == "valid", F.col("freq"))).alias("n_items"),
            F.count("*").alias("n_rows"),
            F.max(F.unix_micros("batch_time")).alias("micros"),
        ]
        counts = count_lines(lines, strict, by_second).observe(observation, *metrics)
        counts.write.partitionBy("status").parquet(log.part_dir("counts", attempt))
        return spark.range(1, numPartitions=1).select(
            F.lit(port).alias("port"),
            F.timestamp_micros(F.lit(observation.get["micros"]).cast("long")).alias(
                "batch_time"
            ),
            *[
                F.lit(observation.get[name]).alias(name)
                for name in ("n_items", "n_rows")
            ],
        )

    process_batches(log, feed, write_counts, threshold, idle_seconds)
    last_entry = log.entry_reaching(threshold)
    counts = log.read("counts", last_entry.parts if last_entry else [])
    if by_second and last_entry and last_entry.items_after > threshold:
        # An earlier run with a higher threshold may have committed rows past this run's cutoff.
        last_batch = log.read("counts", [last_entry.attempt])
        items = last_batch.filter(F.col("item").isNotNull()).withColumnRenamed(
            "freq", "n"
        )
        cutoff = find_threshold_time(items, threshold - last_entry.items_before)
        last_batch = last_batch.filter(F.unix_micros("batch_time") <= cutoff)
        counts = log.read("counts", last_entry.earlier).unionByName(last_batch)
    return counts.groupBy("port", "item").agg(F.sum("freq").alias("freq"))


def read_batch_sizes(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return ``batch_id``, ``port``, ``batch_time`` and ``n_items`` of a feed's non-empty batches.

    ``port`` is null for batches logged as a total across all ports.
    """
    entries = BatchLog(spark, work_dir, {}).read("batches").filter(F.col("n_items") > 0)
    return entries.select("batch_id", "port", "batch_time", "n_items")


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return ``port``, ``line`` and ``freq`` for the rejected lines in committed batches."""
    table = "rejected" if has_part_file(spark, f"{work_dir}/rejected/*") else "counts"
    lines = BatchLog(spark, work_dir, {table: LINE_COUNTS}).read(table)
    rejected = lines.filter(F.col("item").isNull())
    return rejected.groupBy("port", "line").agg(F.sum("freq").alias("freq"))


def sketch_feed(
    spark: SparkSession,
    source: str,
    hashes: Hashes,
    left: int,
    right: int,
    source_format: str = "capture",
    port: int | None = None,
    work_dir: str | None = None,
    threshold: int | None = None,
    idle_seconds: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Incrementally update a count sketch of each feed's items in [left, right]; return its cells.

    Each batch merges its items into the latest version of the sketches, writes a new version to
    ``sketches``, and logs its timestamp and size per port. Only the latest version is read back, so
    state size is bounded regardless of how long the feeds run. Options and reader functions are the
    same as for ``consume_feed``, except that a threshold lower than an earlier run's is rounded up
    to one of that run's batch boundaries.
    """
    feed = line_feed(source, source_format, port)
    settings = {
        "hashes": hashes,
        "interval": (left, right),
        "source": (source_format, port),
    }
    work_dir = claim_work_dir(spark, work_dir, "sketch_feed", **settings)
    log = BatchLog(spark, work_dir, {"rejected": LINE_COUNTS})

    def read_cells(entry: LogEntry | None) -> DataFrame:
        paths = [log.part_dir("sketches", entry.attempt)] if entry else []
        return spark.read.schema(CELL_SCHEMA).parquet(*paths)

    def update_sketches(lines: DataFrame, attempt: str) -> DataFrame:
        counts = count_lines(lines, strict).persist()
        is_valid = F.col("status") == "valid"
        try:
            in_range = counts.filter(F.col("item").between(left, right))
            (
                build_sketch(in_range, hashes, ["port"], F.col("freq"))
                .unionByName(read_cells(log.last))
                .groupBy("port", "sketch_row", "bucket")
                .agg(
                    F.sum("counter").alias("counter"), F.sum("n_items").alias("n_items")
                )
                .write.parquet(log.part_dir("sketches", attempt))
            )
            counts.filter(~is_valid).drop("status").write.parquet(
                log.part_dir("rejected", attempt)
            )
            port_sizes = counts.groupBy("port").agg(
                F.max("batch_time").alias("batch_time"),
                F.sum(F.when(is_valid, F.col("freq"))).alias("n_items"),
                F.count("*").alias("n_rows"),
            )
            port_sizes.write.parquet(log.part_dir("sizes", attempt))
        finally:
            counts.unpersist()
        return spark.read.schema(port_sizes.schema).parquet(
            log.part_dir("sizes", attempt)
        )

    process_batches(log, feed, update_sketches, threshold, idle_seconds)
    return read_cells(log.entry_reaching(threshold))


def live_feed_sketch(
    spark: SparkSession,
    source: str,
    hashes: Hashes | None = None,
    left: int = 1,
    right: int = 1_000_000_000,
    work_dir: str | None = None,
    **feed_options,
) -> DataFrame:
    """Run ``sketch_feed``, and return a dense ``counters`` array per ``port`` and ``sketch_row``.

    Each row also includes the feed's exact ``n_in_range`` and its ``f2_estimate``. A feed with no
    items in range has all-zero counters and a null estimate. By default, the sketch has width 1024
    and reads its hash coefficients from the ``sketch_hashes`` table under ``source``.
    """
    if hashes is None:
        coefficients = spark.read.parquet(f"{source}/sketch_hashes.parquet")
        hashes = PolynomialHashes.from_table(coefficients, width=1024)
    work_dir = work_dir or new_work_dir_path(spark, "sketch_feed")
    cells = sketch_feed(
        spark, source, hashes, left, right, work_dir=work_dir, **feed_options
    )

    sketch_rows = F.lit([row["sketch_row"] for row in hashes.rows]).cast("array<long>")
    cell_grid = (
        BatchLog(spark, work_dir, {})
        .read("batches")
        .filter(F.col("n_rows") > 0)
        .select("port")
        .distinct()
        .withColumn("sketch_row", F.explode(sketch_rows))
        .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(hashes.width - 1))))
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("bucket", "counter")))
    return (
        cell_grid.join(cells, ["port", "sketch_row", "bucket"], "left")
        .fillna(0, ["counter", "n_items"])
        .groupBy("port", "sketch_row")
        .agg(
            sorted_cells["counter"].alias("counters"),
            F.sum("n_items").alias("n_in_range"),
        )
        .join(sketched_second_moment(cells, ["port"]).drop("n_items"), "port", "left")
    )


def distinct_items_report(
    spark: SparkSession, source: str, **feed_options
) -> DataFrame:
    """Return each feed's ``n_items``, ``n_rejected``, exact ``n_distinct`` and ``max_item``.

    ``feed_options`` are passed to ``consume_feed``.
    """
    item, freq = F.col("item"), F.col("freq")
    return (
        consume_feed(spark, source, **feed_options)
        .groupBy("port")
        .agg(
            F.sum(F.when(item.isNotNull(), freq).otherwise(0)).alias("n_items"),
            F.sum(F.when(item.isNull(), freq).otherwise(0)).alias("n_rejected"),
            F.count(item).alias("n_distinct"),
            F.max(item).alias("max_item"),
        )
    )


def live_stream_report(
    spark: SparkSession,
    source: str,
    threshold: int = LIVE_THRESHOLD,
    idle_seconds: float | None = math.inf,
    **feed_options,
) -> DataFrame:
    """Report on a live feed after consuming ``threshold`` items, with no idle timeout by default.

    Returns the columns of ``distinct_items_report``, plus a ``reached`` flag for the threshold.
    """
    report = distinct_items_report(
        spark, source, threshold=threshold, idle_seconds=idle_seconds, **feed_options
    )
    return report.withColumn(
        "reached", report.agg(F.sum("n_items")).scalar() >= threshold
    )


def replayed_stream_report(
    spark: SparkSession, data_dir: str, threshold: int = LIVE_THRESHOLD, **feed_options
) -> DataFrame:
    """Run ``live_stream_report`` on a finished capture, up to the threshold or end of input."""
    return live_stream_report(
        spark, data_dir, threshold, idle_seconds=None, **feed_options
    )


def compare_with_sketch(
    frequencies: DataFrame, hashes: SeededHashes, left: int, right: int, k: int
) -> tuple[DataFrame, DataFrame]:
    """Sketch each feed's items in [left, right], and return accuracy metrics and the top-k items.

    ``frequencies`` is the output of ``consume_feed``. Count sketches are linear, so weighting by
    frequency gives the same counters as adding every occurrence. It also ensures that the exact and
    estimated results cover the same rows.
    """
    ensure_checkpoint_dir(frequencies.sparkSession)
    frequencies = frequencies.checkpoint()
    item, freq = F.col("item"), F.col("freq")
    in_range = frequencies.filter(item.between(left, right))
    sketches = build_sketch(in_range, hashes, ["port"], weight=freq).checkpoint()

    # Avoid shuffling a whole feed into one window partition. For small k, Spark pushes the rank
    # limit below the shuffle; for larger k, first take the top k within each salted partition.
    candidates = in_range
    if k > MAX_PUSHED_RANK:
        salted_window = Window.partitionBy(
            "port", F.pmod(F.xxhash64(item), RANKING_SALTS)
        )
        candidates = in_range.withColumn(
            "place", F.row_number().over(salted_window.orderBy(freq.desc(), item))
        ).filter(F.col("place") <= k)
    rank_window = Window.partitionBy("port").orderBy(freq.desc(), item)
    ranked = candidates.withColumn("place", F.row_number().over(rank_window))
    top_items = (
        add_sketch_coordinates(ranked.filter(F.col("place") <= k), hashes)
        .join(sketches, ["port", "sketch_row", "bucket"])
        .groupBy("port", "item", "place", "freq")
        .agg(F.median(F.col("sign") * F.col("counter")).alias("est_freq"))
    )

    freq_in_range = F.when(item.between(left, right), freq)
    exact_stats = frequencies.groupBy("port").agg(
        F.sum(F.when(item.isNotNull(), freq).otherwise(0)).alias("n_items"),
        F.zeroifnull(F.sum(freq_in_range)).alias("n_in_range"),
        F.count(freq_in_range).alias("n_distinct"),
        (F.sum(F.pow(freq_in_range, 2)) / F.pow(F.sum(freq_in_range), 2)).alias("f2"),
    )
    f2_estimates = sketched_second_moment(sketches, ["port"]).drop("n_items")
    errors = top_items.groupBy("port").agg(
        F.avg(F.abs(freq - F.col("est_freq")) / freq).alias("avg_rel_err")
    )
    return (
        exact_stats.join(f2_estimates, "port", "left").join(errors, "port", "left"),
        top_items,
    )


def sketch_accuracy_report(
    spark: SparkSession,
    source: str,
    hashes: SeededHashes = SeededHashes(depth=9, width=4096),
    left: int = 1,
    right: int = 1_000_000_000,
    k: int = 20,
    **feed_options,
) -> DataFrame:
    """Report count sketch accuracy for each feed's items in [left, right].

    Returns the exact ``n_items``, ``n_in_range``, ``n_distinct`` and ``f2``, plus the sketch's
    ``f2_estimate`` and its ``avg_rel_err`` over the ``k`` most frequent items. The last three are
    null for a feed with no items in range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    frequencies = consume_feed(spark, source, **feed_options)
    accuracy, _ = compare_with_sketch(frequencies, hashes, left, right, k)
    return accuracy


def top_k_report(
    spark: SparkSession,
    source: str,
    hashes: SeededHashes = SeededHashes(depth=9, width=4096),
    left: int = 1,
    right: int = 1_000_000_000,
    k: int = 20,
    **feed_options,
) -> DataFrame:
    """Return each feed's ``k`` most frequent items in [left, right]; ties go to the smaller item.

    Each row has the item's rank (``place``), exact ``freq`` and count sketch estimate ``est_freq``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    frequencies = consume_feed(spark, source, **feed_options)
    _, top_items = compare_with_sketch(frequencies, hashes, left, right, k)
    return top_items


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Consume feeds of one integer per line."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    ingest = commands.add_parser(
        "ingest", help="store a capture's valid lines as typed items"
    )
    ingest.add_argument("source", help="folder that holds stream_lines.parquet")
    distinct = commands.add_parser(
        "distinct", help="report length, distinct and largest items"
    )
    sketch = commands.add_parser(
        "sketch", help="compare a count sketch with exact frequencies"
    )
    cells = commands.add_parser(
        "cells", help="keep only a count sketch, in fixed space"
    )
    for command in (sketch, cells):
        for name in ("depth", "width", "left", "right"):
            command.add_argument(name, type=int)
        command.add_argument("--seed", type=int, default=0)
    sketch.add_argument("k", type=int)
    cells.add_argument(
        "--hashes", help="Parquet table of agreed coefficients, instead of a seed"
    )
    for command in (distinct, sketch, cells):
        command.add_argument(
            "source", help="folder of the capture or text files, or a host name"
        )
        command.add_argument("port", type=int, nargs="?")
        command.add_argument("--source-format", choices=LINE_FORMATS, default="capture")
        command.add_argument(
            "--follow", action="store_true", help="wait for more; sockets do"
        )
        command.add_argument("--idle-seconds", type=float, default=math.inf)
        command.add_argument(
            "--output", help="new folder for the result; default: in work-dir"
        )
        command.add_argument(
            "--threshold", type=int, help=f"when following: {LIVE_THRESHOLD}"
        )
    for command in (ingest, distinct, sketch, cells):
        command.add_argument(
            "--work-dir", help="folder for the job's tables; reuse it to resume"
        )
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
    args = parser.parse_args(argv)
    if min(getattr(args, name, 1) for name in ("depth", "width", "k")) < 1:
        parser.error("depth, width and k must be at least 1")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"feed_{args.command}").getOrCreate()
    work_dir = args.work_dir or new_work_dir_path(spark, "feed")
    print(f"Source: {args.source}. Tables are in {work_dir}.")
    if args.command == "ingest":
        read_item_stream(spark, args.source, work_dir, args.strict)
        return

    follow = args.follow or args.source_format == "socket"
    feed_options = {
        "source_format": args.source_format,
        "port": args.port,
        "work_dir": work_dir,
        "threshold": (
            LIVE_THRESHOLD if follow and args.threshold is None else args.threshold
        ),
        "idle_seconds": args.idle_seconds if follow else None,
        "strict": args.strict,
    }
    output = args.output or f"{work_dir}/result-{uuid.uuid4().hex}"
    print(f"The full result goes to {output}.")
    if args.command == "cells":
        hashes = SeededHashes(args.depth, args.width, args.seed)
        if args.hashes:
            hashes = PolynomialHashes.from_table(
                spark.read.parquet(args.hashes), args.width
            )
            if len(hashes.rows) != args.depth:
                parser.error(
                    f"{args.hashes} has {len(hashes.rows)} rows, not {args.depth}"
                )
        sketches = sketch_feed(
            spark, args.source, hashes, args.left, args.right, **feed_options
        )
        sketches.write.parquet(f"{output}/cells")
        report = sketched_second_moment(sketches, ["port"])
        report = report.withColumnRenamed("n_items", "n_in_range")
    elif args.command == "distinct":
        report = distinct_items_report(spark, args.source, **feed_options)
    else:
        hashes = SeededHashes(args.depth, args.width, args.seed)
        frequencies = consume_feed(spark, args.source, **feed_options)
        report, top_items = compare_with_sketch(
            frequencies, hashes, args.left, args.right, args.k
        )
        top_items.write.parquet(f"{output}/top_items")
        print(
            f"Sketch of {args.depth} x {args.width}, [{args.left}, {args.right}], top {args.k}:"
        )
        if args.k <= MAX_PRINTED_K:
            top_items = spark.read.parquet(f"{output}/top_items")
            top_items.orderBy("port", "place").show(MAX_PRINTED_ROWS, truncate=False)
    report.write.parquet(f"{output}/report")
    spark.read.parquet(f"{output}/report").orderBy("port").show(
        MAX_PRINTED_ROWS, truncate=False
    )


if __name__ == "__main__":
    main()
