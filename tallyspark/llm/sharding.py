"""Assign documents to shards balanced by byte size, keeping each group in a single shard.

Sizes are balanced with the largest differencing method (Karmarkar and Karp, 1982), which gives much
more even shards than greedily filling the smallest one.

    python -m tallyspark.llm.sharding DOCUMENTS OUTPUT --shards 24
"""

import argparse
import heapq
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.workspace import ensure_checkpoint_dir

# Documents are stored as length-prefixed text.
LENGTH_FIELD_BYTES = 8
ITEMS_PER_BUCKET = 5_000


def partition_by_differencing(sizes: Sequence[int], n_parts: int) -> np.ndarray:
    """Assign each size to a part from 0 to ``n_parts - 1``, balancing the parts' totals.

    Each item starts as its own partial partition. The two partial partitions with the widest gap
    between their largest and smallest parts are merged repeatedly until one remains, pairing the
    largest part of one with the smallest of the other and so on. Part 0 has the largest total.
    """
    # A partial partition lists its non-empty parts, largest first, as (total, root item) pairs.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, tiebreaker, parts = heapq.heappop(heap)
        _, _, other_parts = heapq.heappop(heap)
        n_nonempty = len(parts)
        for target_index, (size, member) in zip(reversed(range(n_parts)), other_parts):
            if target_index < n_nonempty:
                total, root = parts[target_index]
                parts[target_index] = (total + size, root)
                merges.append((member, root))
            else:
                parts.append((size, member))
        parts.sort(reverse=True)
        min_total = parts[-1][0] if len(parts) == n_parts else 0
        heapq.heappush(heap, (min_total - parts[0][0], tiebreaker, parts))

    part_ids = np.zeros(len(sizes), dtype=np.int32)
    for _, _, parts in heap:
        part_ids[[root for _, root in parts]] = range(len(parts))
    for member, root in reversed(merges):
        part_ids[member] = part_ids[root]
    return part_ids


def place_items(items: DataFrame, n_shards: int) -> DataFrame:
    """Assign a ``shard`` and ``first_slot`` to each ``item``, given its ``size`` and ``n_rows``.

    While there are too many items for one task, they are hashed into buckets and each bucket is
    partitioned into ``n_shards`` bundles, which become the items of the next level. An oversized
    item gets its own bundle. One bucket is left unbundled so that the final level has small items
    with which to correct the remaining imbalance.
    """
    bucket_size = max(ITEMS_PER_BUCKET, 4 * n_shards)

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        # Sort to break ties deterministically, so a retried task gives the same result.
        bucket = bucket.sort_by("item")
        parts = partition_by_differencing(bucket["size"].to_numpy().tolist(), n_shards)
        order = np.argsort(parts, kind="stable")
        bucket, parts = bucket.take(order), parts[order]
        n_rows = bucket["n_rows"].to_numpy()
        row_offsets = np.cumsum(n_rows) - n_rows
        offsets = row_offsets - row_offsets[np.searchsorted(parts, parts)]
        return bucket.append_column("part", [parts]).append_column("offset", [offsets])

    schema = "item binary, size long, n_rows long, bucket long, part int, offset long"
    is_unbundled = F.col("bucket") == 0
    levels = []
    for level in itertools.count():
        n_items = items.count()
        n_buckets = math.ceil(n_items / bucket_size) if n_items > 3 * bucket_size else 1
        split = (
            items.withColumn(
                "bucket", F.pmod(F.xxhash64("item", F.lit(level)), n_buckets)
            )
            .groupBy("bucket")
            .applyInArrow(partition_bucket, schema)
        )
        if n_buckets == 1:
            break
        bundle_id = F.concat_ws("/", F.lit(level), "bucket", "part").cast("binary")
        bundled = split.select(
            "item",
            "size",
            "n_rows",
            F.when(is_unbundled, F.col("item")).otherwise(bundle_id).alias("bundle"),
            F.when(is_unbundled, 0).otherwise(F.col("offset")).alias("offset"),
        ).checkpoint()
        levels.append(bundled)
        items = bundled.groupBy(F.col("bundle").alias("item")).agg(
            F.sum("size").alias("size"), F.sum("n_rows").alias("n_rows")
        )

    result = split.select(
        "item", F.col("part").alias("shard"), F.col("offset").alias("first_slot")
    )
    for bundled in reversed(levels):
        result = bundled.join(
            result.withColumnRenamed("item", "bundle"), "bundle"
        ).select(
            "item", "shard", (F.col("first_slot") + F.col("offset")).alias("first_slot")
        )
    return result


def assign_shards(
    docs: DataFrame, n_shards: int, group: Column | None = None
) -> DataFrame:
    """Add each document's ``size`` in bytes, ``shard``, and zero-based ``slot`` in that shard.

    Documents with the same string value of ``group`` (``text`` by default) share a shard and have
    consecutive slots. A group larger than the average shard size gets a dedicated shard. Groups are
    salted by ``doc_id``, so counting and numbering a skewed group is still spread over many tasks.

    Null texts and null groups are treated as empty strings. Duplicate rows and rows with null ids
    each get their own slot. With fewer groups than shards, the trailing shards are empty. Other
    columns are preserved; existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")
    ensure_checkpoint_dir(docs.sparkSession)
    group = F.coalesce(
        F.col("text") if group is None else group.cast("string"), F.lit("")
    )
    # Salt by hash range so that the order within a group is independent of the number of salts.
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 33)
    salted_docs = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("document"),
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("long") + LENGTH_FIELD_BYTES).alias(
            "size"
        ),
        F.unhex(F.sha2(group, 256).substr(1, 32)).alias("item"),
        F.shiftright(id_hash * n_salts, 31).alias("salt"),
    )
    stats = (
        salted_docs.groupBy("item", "salt")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
        .checkpoint()
    )
    groups = stats.groupBy("item").agg(
        F.sum("size").alias("size"), F.sum("n_rows").alias("n_rows")
    )

    salt_offset = F.sum("n_rows").over(
        Window.partitionBy("item").orderBy("salt")
    ) - F.col("n_rows")
    assignments = stats.join(place_items(groups.checkpoint(), n_shards), "item").select(
        "item", "salt", "shard", (F.col("first_slot") + salt_offset).alias("first_slot")
    )
    salt_window = Window.partitionBy("item", "salt").orderBy(id_hash, "doc_id", "size")
    return (
        salted_docs.join(assignments, ["item", "salt"])
        .withColumn("slot", F.col("first_slot") + F.row_number().over(salt_window) - 1)
        .select("document.*", "size", "shard", "slot")
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Return each document's size, checksum, shard and slot, co-locating identical texts.

    The ``law`` column names the balancing metric. ``grown_shard`` is always null because adding a
    shard requires resharding all documents.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        "text",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Write documents as shards of equal bytes."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument(
        "output", help="new folder for the result, partitioned by shard"
    )
    parser.add_argument("--shards", type=int, default=24)
    parser.add_argument(
        "--group", default="text", help="column whose equal values stay together"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("shard documents").getOrCreate()
    (
        assign_shards(
            spark.read.parquet(args.documents), args.shards, F.col(args.group)
        )
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(args.output)
    )


if __name__ == "__main__":
    main()
