"""Exactly-once ingestion of a feed's batches, with early stopping at an item count threshold.

A feed is identified by its ``port``. ``source_format`` determines how ``source`` is interpreted:

- ``capture``: a directory containing ``stream_lines``, an append-only table of raw lines from
  multiple feeds. ``port`` optionally filters it to one feed.
- ``items``: like ``capture``, but reads typed items from ``stream_items``.
- ``text``: a directory of incoming text files for a single feed, labeled with ``port``.
- ``socket``: a host that sends lines on ``port``. Sockets are not replayable, so in-flight lines
  are lost when a run stops; the other sources resume without loss or duplication.

For table sources, the threshold is applied in ``batch_time`` order, regardless of file layout. In
this mode the stream provides only the paths of new files, and their time ranges come from Parquet
footers. Files are read in time order, and only as many as are needed to reach the threshold; the
rest are left for a run with a higher one. Newly arrived files are queued behind the backlog.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parsing import parse_item
from tallyspark.operators.running_totals import find_threshold_time
from tallyspark.streaming import ITEM_SCHEMA, LINE_SCHEMA
from tallyspark.streaming.batch_log import BatchLog
from tallyspark.streaming.state import BYTES_PER_BATCH, open_stream, run_query
from tallyspark.workspace import has_part_file

logger = logging.getLogger(__name__)

LINE_FORMATS = ("capture", "text", "socket")
TABLES = {
    "capture": ("stream_lines", LINE_SCHEMA),
    "items": ("stream_items", ITEM_SCHEMA),
}

# Default number of items to consume from an unbounded feed before stopping.
LIVE_THRESHOLD = 10_000_000

BATCH_MESSAGE = "Batch %d of %s at %s has %d items"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
RANGE_SCHEMA = "file string, first_time timestamp, last_time timestamp, n_rows long"

# Writes a batch under the given attempt ID, and returns the sizes for ``BatchLog.commit``.
BatchWriter = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A source of rows with ``port``, ``batch_time`` and either a raw ``line`` or an ``item``."""

    source: str
    source_format: str = "capture"
    port: int | None = None

    @property
    def table_path(self) -> str:
        return f"{self.source}/{TABLES[self.source_format][0]}.parquet"

    def item(self) -> Column:
        """Return the item column expression, which is null for missing or malformed values."""
        return (
            F.col("item")
            if self.source_format == "items"
            else parse_item(F.col("line"))
        )

    def own_rows(self, df: DataFrame) -> DataFrame:
        rows = df.drop("record_id")
        return rows if self.port is None else rows.filter(F.col("port") == self.port)

    def open(
        self, spark: SparkSession, follow: bool, threshold: int | None
    ) -> DataFrame:
        """Open the feed as a stream. Text and socket lines get their micro-batch's timestamp."""
        if self.source_format in TABLES:
            return self.own_rows(
                open_stream(spark, self.table_path, TABLES[self.source_format][1])
            )
        if self.source_format == "text":
            # Items take at least two bytes, so a multi-file batch has at most threshold / 16 items.
            batch_bytes = (
                BYTES_PER_BATCH if threshold is None else max(threshold // 8, 1)
            )
            lines = open_stream(spark, self.source, "line string", "text", batch_bytes)
        elif self.source_format == "socket" and self.port is not None and follow:
            address = {"host": self.source, "port": self.port}
            lines = spark.readStream.format("socket").options(**address).load()
        else:
            raise ValueError(
                "the source is a table, text, or a socket with port and idle_seconds"
            )
        port = F.lit(self.port or 0).cast("long")
        return lines.toDF("line").withColumns(
            {"port": port, "batch_time": F.current_timestamp()}
        )

    def read_files(self, spark: SparkSession, file_uris: Sequence[str]) -> DataFrame:
        """Read the given files from the source table, preserving its partition columns."""
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in file_uris]
        reader = spark.read.schema(TABLES[self.source_format][1])
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.table_path)
        if hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(
            hadoop_path
        ):
            reader = reader.option("basePath", self.table_path)
        return reader.parquet(*paths)


def footer_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``file``'s row group time ranges and row counts, or nulls without footer stats."""
    ts = pa.timestamp("us", "UTC")
    schema = pa.schema(
        {"file": pa.string(), "first_time": ts, "last_time": ts, "n_rows": "i8"}
    )

    def read_row_group_ranges(uri: str) -> list[tuple]:
        try:
            filesystem, path = FileSystem.from_uri(uri)
            footer = pq.read_metadata(path, filesystem=filesystem)
            col_index = footer.schema.names.index("batch_time")
        except (OSError, ValueError):
            return [(uri,)]
        row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
        group_stats = [
            (group.column(col_index).statistics, group.num_rows) for group in row_groups
        ]
        if not all(
            stats and stats.has_min_max for stats, n_rows in group_stats if n_rows
        ):
            return [(uri,)]
        return [
            (uri, stats.min, stats.max, n_rows)
            for stats, n_rows in group_stats
            if n_rows
        ]

    for batch in batches:
        rows = [
            row
            for uri in batch["file"].to_pylist()
            for row in read_row_group_ranges(uri)
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def list_files(ranges: DataFrame) -> list[str]:
    return [row.file for row in ranges.select("file").distinct().collect()]


def index_file_time_ranges(feed: Feed, files: DataFrame, index_dir: str) -> None:
    """Write an index of the time ranges of ``files``, so that their footers are read only once.

    Falls back to scanning the ``batch_time`` column when a footer has no min/max statistics (as
    with INT96 timestamps) or the file system is accessible only through Spark.
    """
    ranges = files.mapInArrow(footer_ranges, RANGE_SCHEMA).persist()
    try:
        index = ranges.filter(F.col("n_rows").isNotNull())
        if to_scan := list_files(ranges.filter(F.col("n_rows").isNull())):
            by_file = feed.read_files(files.sparkSession, to_scan).groupBy(
                "_metadata.file_path"
            )
            index = index.union(
                by_file.agg(F.min("batch_time"), F.max("batch_time"), F.count("*"))
            )
        index.repartition(1).write.mode("append").parquet(index_dir)
    finally:
        ranges.unpersist()


def read_next_rows(
    feed: Feed,
    ranges: DataFrame,
    after: int | None,
    n_needed: int | None,
    scan_factor: int,
) -> tuple[DataFrame, int | None]:
    """Return the next rows past timestamp ``after``, and their inclusive upper time bound.

    Selects enough files to cover ``n_needed * scan_factor`` rows. If they contain ``n_needed``
    valid items, the result ends with the one-second batch that reaches that count. The upper bound
    is None if no rows remain after this read.
    """

    def overlaps_range(min_col: str, max_col: str, until: int | None) -> Column:
        is_new = (
            F.lit(True)
            if after is None
            else F.col(max_col) > F.timestamp_micros(F.lit(after))
        )
        if until is None:
            return is_new
        return is_new & (F.col(min_col) <= F.timestamp_micros(F.lit(until)))

    def read_rows_until(until: int | None) -> DataFrame:
        files = list_files(
            ranges.filter(overlaps_range("first_time", "last_time", until))
        )
        rows = feed.own_rows(feed.read_files(ranges.sparkSession, files))
        return rows.filter(overlaps_range("batch_time", "batch_time", until))

    if n_needed is None:
        return read_rows_until(None), None
    pending = ranges.filter(overlaps_range("first_time", "last_time", None))
    row_counts = pending.select(
        F.col("last_time").alias("batch_time"), F.col("n_rows").alias("n")
    )
    if (row_counts.agg(F.sum("n")).first()[0] or 0) < n_needed:
        return read_rows_until(None), None

    until = find_threshold_time(row_counts, n_needed * scan_factor)
    rows = read_rows_until(until)
    item_counts = rows.groupBy("batch_time").agg(F.count(feed.item()).alias("n"))
    cutoff = find_threshold_time(item_counts, n_needed)
    return (rows, until) if cutoff is None else (read_rows_until(cutoff), cutoff)


def process_batches(
    log: BatchLog,
    feed: Feed,
    write_batch: BatchWriter,
    threshold: int | None = None,
    idle_seconds: float | None = None,
) -> None:
    """Write each uncommitted batch of ``feed`` with ``write_batch``, and commit it to ``log``.

    With ``idle_seconds``, the feed is processed in one-second micro-batches until it has been idle
    for that long; otherwise only the currently available data is processed. With ``threshold``, the
    run ends with the one-second batch in which the item count across all ports reaches it. In that
    case text sources are rate-limited to a few files per batch, and one extra batch may be
    committed before the query stops.
    """
    if threshold is not None and threshold < 1:
        raise ValueError(f"threshold must be at least 1, got {threshold}")
    spark, checkpoint, base_batch_id = log.spark, f"{log.work_dir}/checkpoint", 0

    def threshold_reached() -> bool:
        return threshold is not None and log.n_items >= threshold

    def commit_batch(
        batch_df: DataFrame, batch_id: int, until: int | None = None
    ) -> None:
        attempt = log.new_attempt()
        metrics = log.commit(attempt, batch_id, until, write_batch(batch_df, attempt))
        if metrics["n_items"]:
            port_label = "all ports" if feed.port is None else f"port {feed.port}"
            logger.info(
                BATCH_MESSAGE, batch_id, port_label, metrics["time"], metrics["n_items"]
            )

    def process_pending_files() -> None:
        # Null items and rows from other ports can leave a read below target; scale up the next one.
        scan_factor = 1
        while not threshold_reached():
            batch_id = log.next_batch_id
            if not has_part_file(
                spark, index_dir := f"{log.work_dir}/files/batch_id={batch_id}"
            ):
                return
            ranges = spark.read.schema(RANGE_SCHEMA).parquet(index_dir)
            after = log.last and log.last.until
            n_needed = threshold and threshold - log.n_items
            batch_df, until = read_next_rows(feed, ranges, after, n_needed, scan_factor)
            commit_batch(batch_df, batch_id, until)
            scan_factor = 1 if until is None else 4 * scan_factor

    def process_file_batch(files: DataFrame, batch_id: int) -> None:
        index_dir = f"{log.work_dir}/files/batch_id={batch_id}"
        if batch_id >= log.next_batch_id and not has_part_file(spark, index_dir):
            index_file_time_ranges(feed, files, index_dir)
        process_pending_files()

    def process_row_batch(batch_df: DataFrame, batch_id: int) -> None:
        if base_batch_id + batch_id >= log.next_batch_id:
            commit_batch(batch_df, base_batch_id + batch_id)

    if feed.source_format in TABLES and threshold is not None:
        files = open_stream(
            spark, feed.table_path, FILE_SCHEMA, "binaryFile", batch_bytes=None
        )
        writer = files.select(F.col("_metadata.file_path").alias("file")).writeStream
        writer = writer.foreachBatch(process_file_batch)
    else:
        stream_df = feed.open(spark, idle_seconds is not None, threshold)
        writer = stream_df.writeStream.foreachBatch(process_row_batch)
    if feed.source_format == "socket":
        # Offsets are per connection, so use a new checkpoint and continue batch IDs from the log.
        checkpoint, base_batch_id = (
            f"{checkpoint}-{uuid.uuid4().hex}",
            log.next_batch_id,
        )

    process_pending_files()
    if not threshold_reached():
        run_query(
            writer.option("checkpointLocation", checkpoint),
            idle_seconds,
            threshold_reached,
        )
