"""Shared helpers for resumable streaming jobs: sources, persisted settings and state."""

import argparse
import itertools
import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyspark.workspace import new_work_dir_path

# A backlog is processed in micro-batches of this size, each committed before the next starts.
BYTES_PER_BATCH = 2**40
ARROW_BATCHES_PER_SLICE = 100

ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# State store snapshots are written by background maintenance, which a short run never triggers.
# Without snapshots, every read would replay all changes since the first batch.
SHORT_RUN_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def open_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    batch_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a single file or a flat or partitioned directory; all layouts yield the same rows.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file. If ``batch_bytes``
    is None, it reads all available files.
    """
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)

    # The file source rejects a single file unless recursive lookup is on. That option nulls out a
    # directory's partition columns, so enable it only for sources that cannot have any.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    is_file = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(
        hadoop_path
    )
    return reader.option(
        "recursiveFileLookup", is_file or file_format != "parquet"
    ).load(path)


def claim_work_dir(
    spark: SparkSession, work_dir: str | None, job: str, **settings
) -> str:
    """Validate ``work_dir`` against ``settings`` and return it, or return a new path if it is None.

    The first run persists its job name and settings; a later mismatch raises ``ValueError``.
    Resuming with a different seed, width or interval would silently produce wrong results.
    """
    if work_dir is None:
        return new_work_dir_path(spark, job)
    requested = json.dumps({"job": job, **settings}, sort_keys=True, default=repr)
    try:
        stored = spark.read.text(f"{work_dir}/settings").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None

    if stored is None:
        settings_df = spark.range(1, numPartitions=1).select(
            F.lit(requested).alias("value")
        )
        settings_df.write.mode("append").text(f"{work_dir}/settings")
    elif stored.value != requested:
        raise ValueError(
            f"{work_dir} was started with {stored.value}, not with {requested}"
        )
    return work_dir


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Default to RocksDB for queries started in this context, as their state outgrows the heap."""
    return default_settings(spark, ROCKSDB_SETTINGS)


def run_query(
    writer: DataStreamWriter,
    idle_seconds: float | None = None,
    is_done: Callable[[], bool] = lambda: False,
    read_only: bool = False,
) -> None:
    """Run a query on all available data, or trigger every second until idle for ``idle_seconds``.

    A query cannot be stopped from inside its own batch, so this thread also polls ``is_done``.
    """
    if read_only:
        return
    trigger = (
        {"availableNow": True}
        if idle_seconds is None
        else {"processingTime": "1 second"}
    )
    query = writer.trigger(**trigger).start()
    try:
        last_active_at = time.monotonic()
        while not query.awaitTermination(0.05) and not is_done():
            status = query.status
            if status["isDataAvailable"] or status["message"].startswith(
                "Initializing"
            ):
                last_active_at = time.monotonic()
            elif status["message"].startswith("Waiting") and idle_seconds is not None:
                if time.monotonic() - last_active_at >= idle_seconds:
                    break
    finally:
        query.stop()


def run_stateful_aggregation(
    agg_df: DataFrame,
    work_dir: str,
    idle_seconds: float | None = None,
    read_only: bool = False,
) -> DataFrame:
    """Run a streaming aggregation and read its current result from Spark's state store.

    The state is the result, so a micro-batch writes only its updates, and read cost is independent
    of the number of batches. Each aggregation buffer must equal its final value, as for count, max
    or integer sum. The result is empty before the first micro-batch. Read it promptly: Spark
    retains a state version for only ``spark.sql.streaming.minBatchesToRetain`` more batches.
    """
    spark = agg_df.sparkSession
    checkpoint = f"{work_dir}/checkpoint"
    writer = agg_df.writeStream.outputMode("update").format("noop")
    writer = writer.option("checkpointLocation", checkpoint)
    with default_settings(spark, SHORT_RUN_SETTINGS if idle_seconds is None else {}):
        run_query(writer, idle_seconds, read_only=read_only)
    try:
        # Spark numbers stateful operators from the top of the plan, so the aggregation has ID 0.
        state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    except (Py4JJavaError, PySparkException) as error:
        if "STDS_COMMITTED_BATCH_UNAVAILABLE" not in str(error):
            raise
        return spark.createDataFrame([], agg_df.schema)
    # Multiple sums share a field name in the state; only casting the struct disambiguates them.
    value_type = StructType(
        agg_df.schema.fields[len(state.schema["key"].dataType) :]
    ).toNullable()
    return state.withColumn("value", state.value.cast(value_type)).select(
        "key.*", "value.*"
    )


def add_run_options(parser: argparse.ArgumentParser) -> None:
    """Add ``--work-dir`` and the options that become a job's ``run_options``."""
    parser.add_argument(
        "--work-dir", help="folder for the job's state; reuse it to resume"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow",
        dest="idle_seconds",
        type=float,
        nargs="?",
        const=math.inf,
        help="take new files every second, for ever or until none has come for so many seconds",
    )
    mode_group.add_argument(
        "--read-only", action="store_true", help="only read the result so far"
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming rows with the same key are identical.

    A micro-batch looks up only its own keys in the state store, regardless of state size.
    ``dropDuplicates`` alone would shuffle every duplicate of a hot key to one task, so each
    partition is first deduplicated locally, in bounded slices.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while batch_slice := list(itertools.islice(batches, ARROW_BATCHES_PER_SLICE)):
            table = pa.Table.from_batches(batch_slice)
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_partition, stream.schema).dropDuplicates([key])
