"""Shared fixtures for the Spark session and test data directories."""

import itertools
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.tables import SCHEMAS, awkward_rows, append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parent.parent)
        )
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Xms4g -Xmn1g -XX:+UseParallelGC")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Tests repeat the same plans, so share a large codegen cache across all queries.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # An offset of 5:45 exposes any job whose UTC windows depend on the session's time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic sample tables with a few thousand to a hundred thousand rows each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties, extreme values and malformed lines."""
    directory = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_rows().items():
        append_rows(directory, table, rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty data tables, plus the usual hash coefficients, ranges and lookups."""
    directory = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        is_config_table = table in ("sketch_hashes", "item_ranges", "item_lookups")
        append_rows(directory, table, awkward_rows()[table] if is_config_table else [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-input code paths."""
    limits = {
        "operators.components.LINKS_PER_BUCKET": 60,
        "operators.count_sketch.MAX_BROADCAST_CELLS": 0,
        "operators.skew.MAX_HOT_KEYS": 5,
        "operators.skew.ROWS_PER_SALT": 4,
        "operators.triangle_cells.MAX_COLORS": 0,
        "operators.triangles.LOW_DEGREE": 3,
        "operators.triangles.MAX_BROADCAST_BYTES": 0,
        "operators.triangles.SHORT_LIST": 4,
        "plans.cohesion.MAX_BROADCAST_ROWS": 50,
        "plans.frequencies.RANGES_PER_PASS": 25,
        "plans.triangle_counts.MAX_BROADCAST_WORDS": 0,
        "plans.triangle_counts.PARTS_PER_BLOCK": 3,
        "plans.triangle_counts.WORD_HASH_BITS": 3,
        "plans.triangle_estimates.NEIGHBORS_PER_BLOCK": 5,
        "streaming.feeds.MAX_PUSHED_RANK": 0,
        "streaming.feeds.RANKING_SALTS": 3,
        "streaming.triangles.HUB_DEGREE": 2,
        "streaming.triangles.MAX_BROADCAST_VERTICES": 0,
        "streaming.triangles.MAX_HUBS": 20,
        "streaming.triangles.MAX_LISTED_VERTICES": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"tallyspark.{name}", value)


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a context manager that injects and expects a crash after the n-th Parquet write."""

    @contextmanager
    def inject_crash(n):
        original_write = DataFrameWriter.parquet
        write_counter = itertools.count(1)

        def write_then_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            if next(write_counter) == n:
                raise RuntimeError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_then_crash)
            yield

    return inject_crash


@pytest.fixture
def work_done(spark):
    """Return a context manager that counts the rows Spark reads, shuffles and writes."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_latest_stage_id():
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    @contextmanager
    def collect_metrics():
        metrics = Counter()
        first_stage_id = get_latest_stage_id() + 1
        yield metrics
        # Long sessions evict stage info, starting with skipped stages, which processed no rows.
        for stage_id in filter(
            tracker.getStageInfo, range(first_stage_id, get_latest_stage_id())
        ):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics["read"] += stage.inputRecords()
            metrics["shuffled"] += stage.shuffleWriteRecords()
            metrics["written"] += stage.outputRecords()

    return collect_metrics
