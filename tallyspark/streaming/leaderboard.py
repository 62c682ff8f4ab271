"""Maintain exact item counts, the top-k items and the top-k history for each feed.

After every one-second batch, a feed's top-k holds its k most frequent items so far within a value
range; ties go to the smaller item. Rows are assigned by event time (``batch_time``), so a late row
corrects the subsequent history. Null and malformed items are ignored, and duplicate rows are all
counted.

Counts never decrease, so any item in the top-k after a given second was either already in it or is
one of that second's k leaders: its items with the highest cumulative counts. Leaders are computed
with window functions, and only they are replayed, in one task per feed and hour. New rows affect
only their own items' counts, and the history only from their earliest timestamp onward.

    python -m tallyspark.streaming.leaderboard LEFT RIGHT K SOURCE OUTPUT --work-dir STATE --follow
"""

import argparse
import heapq
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.streaming.batch_log import BatchLog, LogEntry, Table
from tallyspark.streaming.intake import (
    LINE_FORMATS,
    LIVE_THRESHOLD,
    Feed,
    process_batches,
)
from tallyspark.streaming.state import add_run_options, claim_work_dir
from tallyspark.workspace import new_work_dir_path

MAX_BROADCAST_ITEMS = 1_000_000
MICROS_PER_REPLAY = 3600 * 10**6
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1

# Times are in microseconds. Out-of-range items are counted under a null item.
TABLES = {
    "counts": Table("port long, item long, time long, freq long", {"freq": "sum"}),
    "frequencies": Table("port long, item long, freq long", {"freq": "sum"}),
    "leaders": Table("port long, item long, time long, freq long", {"freq": "max"}),
}
HISTORY_SCHEMA = (
    "port long, item long, entered_at timestamp, entry_freq long, left_at timestamp"
)


class LeaderboardSnapshot(NamedTuple):
    """Result tables for all feeds as of one batch.

    ``lengths`` has ``n_items`` and ``n_in_range`` per ``port``, ``frequencies`` has the ``freq`` of
    each in-range ``item``, and ``top_items`` has the top-k items with their rank in ``place``.
    """

    lengths: DataFrame
    frequencies: DataFrame
    top_items: DataFrame
    history: DataFrame


def highest(df: DataFrame, k: int, *keys: str) -> DataFrame:
    """Return the top ``k`` items by ``freq`` per ``keys``, with their rank in ``place``."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("freq"), "item")
    return df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )


def iter_top_k_transitions(
    table: pa.Table, step_col: str, k: int
) -> Iterator[tuple[int, dict, dict]]:
    """Yield each ``step_col`` value with the top-k (item to frequency) before and after it."""
    sorted_rows = sorted(
        zip(*[table[name].to_pylist() for name in (step_col, "freq", "item")])
    )
    top_k = {}
    for step, updates in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        candidates = top_k | {
            item: max(freq, top_k.get(item, 0)) for _, freq, item in updates
        }
        next_top_k = dict(
            heapq.nsmallest(k, candidates.items(), key=lambda kv: (-kv[1], kv[0]))
        )
        yield step, top_k, next_top_k
        top_k = next_top_k


def find_top_k_changes(leaders: DataFrame, since: int, k: int) -> DataFrame:
    """Return top-k entries (with ``freq``) and exits (null ``freq``) at or after ``since``."""

    def to_arrow_table(rows: list[tuple], *columns: str) -> pa.Table:
        schema = pa.schema(dict.fromkeys(columns, pa.int64()))
        return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)

    def compute_initial_top_k(group: pa.Table) -> pa.Table:
        port = group["port"][0].as_py()
        steps = iter_top_k_transitions(group, "period", k)
        rows = [
            (port, period, *pair)
            for period, before, _ in steps
            for pair in before.items()
        ]
        return to_arrow_table(rows, "port", "period", "item", "freq")

    def replay_period(group: pa.Table) -> pa.Table:
        port, rows = group["port"][0].as_py(), []
        for time, before, after in iter_top_k_transitions(group, "time", k):
            if time != MIN_LONG:
                rows += [
                    (port, item, time, after.get(item))
                    for item in before.keys() ^ after
                ]
        return to_arrow_table(rows, "port", "item", "time", "freq")

    is_recent = F.col("time") >= since
    period = F.when(is_recent, F.floor(F.col("time") / MICROS_PER_REPLAY)).otherwise(
        MIN_LONG
    )
    leaders = leaders.withColumn("period", period)
    # Each feed's task reads only k rows per period and carries the top-k forward across periods.
    latest_counts = leaders.groupBy("port", "period", "item").agg(
        F.max("freq").alias("freq")
    )
    initial_top_k = (
        highest(latest_counts, k, "port", "period")
        .groupBy("port")
        .applyInArrow(
            compute_initial_top_k, "port long, period long, item long, freq long"
        )
        .withColumn("time", F.lit(MIN_LONG))
    )
    recent = leaders.filter(is_recent).unionByName(initial_top_k)
    return recent.groupBy("port", "period").applyInArrow(
        replay_period, TABLES["leaders"].schema
    )


def read_history(log: BatchLog, entry: LogEntry | None) -> DataFrame:
    paths = [log.part_dir("history", entry.attempt)] if entry else []
    return log.spark.read.schema(HISTORY_SCHEMA).parquet(*paths)


def store_batch(log: BatchLog, counts: DataFrame, attempt: str, k: int) -> DataFrame:
    """Write a batch's ``counts``, its leaders and the updated history; return per-port stats."""
    item = F.col("item")
    time = F.col("time")
    freq = F.col("freq")
    min_time_obs = Observation()
    row_count_obs = Observation()
    counts = counts.observe(
        min_time_obs, F.coalesce(F.min(time), F.lit(MAX_LONG)).alias("time")
    )
    counts.write.parquet(log.part_dir("counts", attempt))
    counts = log.read("counts", [attempt])
    since = min_time_obs.get["time"]
    frequencies = counts.groupBy("port", "item").agg(F.sum(freq).alias("freq"))
    frequencies = frequencies.observe(row_count_obs, F.count("*").alias("n"))
    frequencies.write.parquet(log.part_dir("frequencies", attempt))

    # An item's count before ``since`` is its stored total minus its stored later counts, which
    # exist only if rows arrived late. This baseline gets a null time so it seeds the running sum.
    deltas = counts
    if log.last:
        keys = log.read("frequencies", [attempt]).select("port", "item")
        keys = (
            F.broadcast(keys) if row_count_obs.get["n"] <= MAX_BROADCAST_ITEMS else keys
        )
        later_counts = log.read("counts").filter(time >= since)
        stored = (
            later_counts.unionByName(
                later_counts.withColumns({"time": F.lit(None), "freq": -freq})
            )
            .unionByName(log.read("frequencies"), allowMissingColumns=True)
            .join(keys, ["port", "item"], "left_semi")
        )
        deltas = (
            counts.unionByName(stored).groupBy("port", "item", "time").agg(F.sum(freq))
        )
    running_sum = F.sum(freq).over(Window.partitionBy("port", "item").orderBy("time"))
    totals = (
        deltas.toDF(*counts.columns)
        .filter(item.isNotNull())
        .withColumn("freq", running_sum)
    )
    leaders = highest(totals.filter(time.isNotNull()), k, "port", "time").drop("place")
    leaders.write.parquet(log.part_dir("leaders", attempt))

    entry_and_exit = F.stack(
        F.lit(2), F.unix_micros("entered_at"), "entry_freq", F.unix_micros("left_at")
    )
    next_change = F.lead("time").over(
        Window.partitionBy("port", "item").orderBy("time")
    )
    all_leaders = log.read("leaders").unionByName(log.read("leaders", [attempt]))
    (
        read_history(log, log.last)
        .select("port", "item", entry_and_exit.alias("time", "freq"))
        .filter(time < since)
        .unionByName(find_top_k_changes(all_leaders, since, k))
        .select(
            "port",
            "item",
            F.timestamp_micros(time),
            freq,
            F.timestamp_micros(next_change),
        )
        .toDF("port", "item", "entered_at", "entry_freq", "left_at")
        .filter(F.col("entry_freq").isNotNull())
        .write.parquet(log.part_dir("history", attempt))
    )
    return counts.groupBy("port").agg(
        F.timestamp_micros(F.max(time)).alias("batch_time"),
        F.sum(freq).alias("n_items"),
        F.count("*").alias("n_rows"),
    )


def live_top_k_history(
    spark: SparkSession,
    source: str,
    left: int = 1,
    right: int = 1_000_000_000,
    k: int = 20,
    source_format: str = "items",
    port: int | None = None,
    work_dir: str | None = None,
    threshold: int | None = None,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Consume a feed and return each contiguous interval an ``item`` spent in its port's top-k.

    ``entered_at`` is the time of the batch in which the item entered, ``entry_freq`` its count
    after that batch, and ``left_at`` the time of the batch that evicted it, or null. See
    ``intake.process_batches`` for the options. Use ``read_snapshot`` to query a running job.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    feed = Feed(source, source_format, port)
    settings = {"interval": (left, right), "k": k, "source": (source_format, port)}
    log = BatchLog(
        spark, claim_work_dir(spark, work_dir, "top_k_history", **settings), TABLES
    )

    def process_batch(batch_df: DataFrame, attempt: str) -> DataFrame:
        item = F.col("item")
        time = F.unix_micros("batch_time").alias("time")
        counts = (
            batch_df.select("port", feed.item().alias("item"), time)
            .filter(item.isNotNull())
            .groupBy(
                "port", F.when(item.between(left, right), item).alias("item"), "time"
            )
            .agg(F.count("*").alias("freq"))
        )
        return store_batch(log, counts, attempt, k)

    process_batches(log, feed, process_batch, threshold, idle_seconds)
    return read_history(log, log.entry_reaching(threshold))


def read_snapshot(
    spark: SparkSession, work_dir: str, threshold: int | None = None
) -> LeaderboardSnapshot:
    """Return the tables as of the last committed batch, or the batch that reached ``threshold``."""
    log = BatchLog(spark, work_dir, TABLES)
    entry = log.entry_reaching(threshold)
    is_in_range = F.col("item").isNotNull()
    totals = log.totals("frequencies", entry.parts if entry else [])
    history = read_history(log, entry)
    lengths = totals.groupBy("port").agg(
        F.sum("freq").alias("n_items"),
        F.sum(F.when(is_in_range, F.col("freq")).otherwise(0)).alias("n_in_range"),
    )
    top_k = totals.join(
        history.filter(F.col("left_at").isNull()), ["port", "item"], "left_semi"
    )
    rank = F.row_number().over(
        Window.partitionBy("port").orderBy(F.desc("freq"), "item")
    )
    return LeaderboardSnapshot(
        lengths, totals.filter(is_in_range), top_k.withColumn("place", rank), history
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Track the most frequent items of live feeds."
    )
    for name in ("left", "right", "k"):
        parser.add_argument(name, type=int)
    parser.add_argument(
        "source", help="folder of the table or text files, or a host name"
    )
    parser.add_argument(
        "output", help="new folder for lengths, frequencies, top_items and history"
    )
    parser.add_argument(
        "--source-format", choices=("items", *LINE_FORMATS), default="items"
    )
    parser.add_argument("--port", type=int)
    parser.add_argument(
        "--threshold", type=int, help=f"for an endless feed: {LIVE_THRESHOLD}"
    )
    add_run_options(parser)
    options = vars(parser.parse_args(argv))
    output = options.pop("output")
    read_only = options.pop("read_only")
    if options["threshold"] is None and options["idle_seconds"] == math.inf:
        options["threshold"] = LIVE_THRESHOLD

    spark = SparkSession.builder.appName("top_k_history").getOrCreate()
    options["work_dir"] = options["work_dir"] or new_work_dir_path(
        spark, "top_k_history"
    )
    if not read_only:
        live_top_k_history(spark, **options)
    snapshot = read_snapshot(spark, options["work_dir"], options["threshold"])
    for name, table in snapshot._asdict().items():
        table.write.parquet(f"{output}/{name}")


if __name__ == "__main__":
    main()
