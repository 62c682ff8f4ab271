"""Shared helpers for conversation operators: turn partitioning and ordered row digests."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyspark.workspace import ensure_checkpoint_dir

# Conversations are partitioned into blocks of 2^BLOCK_BITS consecutive turn numbers.
BLOCK_BITS = 8
FIRST_BLOCK, LAST_BLOCK = -(2**63), 2**63 - 1

# Conversations with more rows than this in one turn are partitioned by row position instead.
MAX_ROWS_PER_TURN = 64

MAX_BROADCAST_TIES = 500_000


def turn_block_id(turn: Column) -> Column:
    """Return a block ID that is monotonic in ``turn``. The lowest ID is reserved for nulls."""
    return F.coalesce(F.shiftright(turn.cast("long"), BLOCK_BITS), F.lit(FIRST_BLOCK))


def add_global_position(df: DataFrame, key: str) -> DataFrame:
    """Sort ``df`` globally and add a unique, monotonically increasing ``position``."""
    sort_cols = [key, "turn", "role", "text", "position"]
    # The initial ID lets range partitioning split large runs of duplicate rows. It is checkpointed
    # so that a retried task sends every row to the same partition.
    return (
        df.withColumn("position", F.monotonically_increasing_id())
        .checkpoint()
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("position", F.monotonically_increasing_id())
        .checkpoint()
    )


def assign_turn_positions(df: DataFrame, key: str) -> DataFrame:
    """Add each row's ``block`` and 1-based row number in it (``place``), per conversation ``key``.

    Rows are ordered by ``turn``, ``role`` and ``text``, nulls first. Text only breaks ties within a
    turn, so the text of other rows is not shuffled unless a downstream step needs it.

    Block size is bounded regardless of the turn numbers. Conversations with many null or duplicate
    turn numbers are ranked first, so the rows of one turn may span several blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    turn_hash = F.xxhash64(key, "turn").alias("slot")
    text_hash = F.xxhash64("text")
    metrics = Observation()
    ties = (
        df.groupBy(turn_hash)
        .agg(
            (F.min(text_hash) != F.max(text_hash)).alias("is_tied"),
            F.when(F.count("*") > MAX_ROWS_PER_TURN, F.min(F.xxhash64(key))).alias(
                "crowded"
            ),
        )
        .filter(F.col("is_tied") | F.col("crowded").isNotNull())
        .observe(
            metrics, F.count("*").alias("n"), F.count("crowded").alias("n_crowded")
        )
        .checkpoint()
    )
    df = df.withColumn("position", F.col("turn").cast("long"))
    if metrics.get["n_crowded"]:
        skewed = ties.select("crowded").dropna().distinct()
        skewed = (
            F.broadcast(skewed)
            if metrics.get["n_crowded"] <= MAX_BROADCAST_TIES
            else skewed
        )
        is_skewed = F.xxhash64(key) == F.col("crowded")
        ranked = add_global_position(df.join(skewed, is_skewed, "left_semi"), key)
        df = df.join(skewed, is_skewed, "left_anti").unionByName(ranked)

    tie_break = F.col("text")
    if metrics.get["n"] <= MAX_BROADCAST_TIES:
        df = df.select("*", turn_hash).join(
            F.broadcast(ties.drop("crowded")), "slot", "left"
        )
        tie_break = F.when(F.col("is_tied"), tie_break)
    block_window = Window.partitionBy(key, "block").orderBy(
        "position", "role", "tie_break"
    )
    return (
        df.withColumns(
            {"block": turn_block_id(F.col("position")), "tie_break": tie_break}
        )
        .withColumn("place", F.row_number().over(block_window))
        .drop("slot", "is_tied", "tie_break", "position")
    )


def digest_in_order(
    df: DataFrame, key: str, order_col: str, content: Column, separator: str, name: str
) -> DataFrame:
    """Return the hex SHA-256 of the concatenated ``content`` per ``key``, in column ``name``.

    Values are sorted by ``order_col`` and joined with ``separator``. SHA-256 cannot be partially
    aggregated, so one task processes all values for a key. They are sorted on disk and hashed as a
    stream, so the task's memory use does not depend on the number of values.
    """
    separator_bytes = separator.encode()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_key = hasher = None
        for batch in batches:
            key_type, keys, digests = batch[key].type, [], []
            for row_key, data in zip(
                batch[key].to_pylist(), batch["piece"].to_pylist()
            ):
                if hasher and row_key == group_key:
                    hasher.update(separator_bytes + data)
                    continue
                if hasher:
                    keys.append(group_key)
                    digests.append(hasher.hexdigest())
                group_key, hasher = row_key, hashlib.sha256(data)
            columns = [pa.array(keys, key_type), pa.array(digests, pa.string())]
            yield pa.record_batch(columns, [key, name])
        if hasher:
            yield pa.record_batch(
                {key: pa.array([group_key], key_type), name: [hasher.hexdigest()]}
            )

    return (
        df.select(key, order_col, content.cast("binary").alias("piece"))
        .repartition(key)
        .sortWithinPartitions(key, order_col)
        .select(key, "piece")
        .mapInArrow(
            hash_partition, StructType([df.schema[key]]).add(name, StringType())
        )
    )
