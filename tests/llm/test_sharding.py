"""Test that shards are balanced, co-locate each group and have contiguous row numbers."""

import heapq
import itertools
import random
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import sharding
from tests.llm.conftest import EDGE_CASE_TEXTS


def compute_partition_sums(sizes, n_parts):
    assignments = sharding.partition_by_differencing(sizes, n_parts)
    return np.bincount(assignments, sizes, n_parts).tolist()


def validate_and_get_shard_sizes(rows, group_col):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col] or ""].add(row.shard)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(sizes.values())


def test_differencing_on_textbook_cases():
    assert compute_partition_sums([8, 7, 6, 5, 4], 2) == [16, 14]
    assert compute_partition_sums([8, 7, 6, 5, 4], 3) == [11, 11, 8]
    assert compute_partition_sums([5, 9], 4) == [9, 5, 0, 0]
    assert compute_partition_sums([1, 2, 3], 1) == [6]


def test_differencing_matches_reference_and_meets_approximation_bound():
    rng = random.Random(2)
    for _ in range(100):
        n_parts, sizes = rng.randint(2, 3), rng.sample(
            range(1, 10**9), rng.randint(1, 8)
        )
        partials = [[size] + [0] * (n_parts - 1) for size in sizes]
        while len(partials) > 1:
            *partials, second, first = sorted(partials, key=np.ptp)
            partials.append(
                [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
            )
        sums = compute_partition_sums(sizes, n_parts)
        assert sums == sorted(partials[0], reverse=True)

        all_assignments = itertools.product(range(n_parts), repeat=len(sizes))
        optimum = min(
            np.bincount(assignment, sizes).max() for assignment in all_assignments
        )
        # Worst-case approximation ratio (Michiels, Korst, Aarts and van Leeuwen, 2007).
        assert sums[0] <= optimum * (4 / 3 - 1 / (3 * n_parts))


def test_differencing_balances_better_than_greedy_partitioning():
    sizes = random.Random(1).sample(range(10**5, 10**6), 1000)
    greedy_sums = [0] * 8
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(greedy_sums, greedy_sums[0] + size)
    assert np.ptp(compute_partition_sums(sizes, 8)) < np.ptp(greedy_sums) / 5


def test_manifest_handles_edge_case_rows(spark, documents, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 2_000_000]),
        (4, "one"),
        (None, "one"),
        (None, None),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = sharding.shard_manifest(spark, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:4] for row in manifest) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in encoded
    )
    assert len(validate_and_get_shard_sizes(manifest, "text_crc32")) == len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("n_copies, n_balanced", [(500, 5), (3000, 4)])
def test_multilevel_balancing_handles_hot_key(
    documents, monkeypatch, n_copies, n_balanced
):
    monkeypatch.setattr(sharding, "ITEMS_PER_BUCKET", 60)
    rng = random.Random(2)
    texts = [f"{n}" + "x" * rng.randrange(200) for n in range(3000)] + [
        "hot " * 25
    ] * n_copies
    rows = sharding.assign_shards(documents(enumerate(texts)), 5).collect()
    sizes = validate_and_get_shard_sizes(rows, "text")[:n_balanced]
    assert len(rows) == len(texts)
    assert sizes[-1] < 1.01 * sizes[0]


def test_sharding_by_custom_key_is_independent_of_input_partitioning(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    original, repartitioned = (
        sorted(sharding.assign_shards(df, 2, F.col("source")).drop("text").collect())
        for df in (docs, docs.repartition(5))
    )
    min_size, max_size = validate_and_get_shard_sizes(original, "source")
    assert original == repartitioned and max_size < 1.05 * min_size


def test_empty_table_and_extra_columns(documents, assert_columns_pass_through):
    assign = partial(sharding.assign_shards, n_shards=3)
    assert assign(documents([])).collect() == []
    assert_columns_pass_through(
        assign, documents([(1, "a"), (2, "bb")]), ["size", "shard", "slot"]
    )
