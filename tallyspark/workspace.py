"""Manage the shared directory for checkpoints, streaming state and intermediate tables."""

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Sorting or grouping this many narrow rows takes about 200 MB.
ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 20_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure ``DataFrame.checkpoint`` has a shared directory configured and return its path.

    Uses ``spark.checkpoint.dir`` or the path given to ``setCheckpointDir``. If neither is set,
    falls back to the ``TALLYSPARK_WORK_DIR`` environment variable, then to a directory in the
    session's warehouse. On a cluster, a local fallback path raises ``ValueError``, because
    executors could not read each other's files there.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        base_dir = (
            os.environ.get("TALLYSPARK_WORK_DIR") or f"{warehouse_dir}/_tallyspark"
        )
        if urlsplit(base_dir).scheme in ("", "file") and not sc.master.startswith(
            "local"
        ):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base_dir)
    return base_dir.rstrip("/")


def new_work_dir_path(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared directory for one run of ``job``."""
    return f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to a new directory and read it back, giving the planner size statistics."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in this context as soon as it finishes.

    Otherwise they accumulate on the executors' disks until the driver runs garbage collection.
    An existing session setting takes precedence, and the configuration is restored on exit.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partitions needed to group ``n_rows`` narrow rows without spilling.

    Uses all cores if there are enough rows to justify the extra tasks.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), parallelism, 1)


@contextmanager
def sized_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily raise the scan and shuffle partition counts to fit ``n_rows`` narrow rows.

    Unlike ``repartition``, this allows partial aggregation of hot keys before the shuffle.
    Settings that are already high enough are unchanged, and the others are restored on exit.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    defaults = {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    override_keys = [
        key for key in defaults if int(original_conf[key] or defaults[key]) < n_tasks
    ]
    for key in override_keys:
        spark.conf.set(key, n_tasks)
    try:
        yield
    finally:
        for key in override_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the file system and working directory Spark's readers would use."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def has_part_file(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a committed part file, without running a Spark job."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
    return bool(
        pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    )
