"""Group near-duplicate texts with MinHash LSH and near-duplicate embeddings with p-stable LSH.

Both jobs collapse exact duplicates into one node, hash the nodes into buckets, verify candidate
pairs by exact similarity, and label each connected component with its minimum id. Large buckets are
split into bounded-size tiles, whose pairs are compared within a task and never materialized as
rows. Intermediate results are saved in the shared checkpoint directory.

    python -m tallyspark.llm.near_duplicates texts DOCUMENTS OUTPUT --threshold 0.8
    python -m tallyspark.llm.near_duplicates embeddings EMBEDDINGS OUTPUT --threshold 0.98
"""

import argparse
import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyspark.operators.components import ENDPOINT_COLUMNS, connected_components
from tallyspark.operators.skew import salted_join
from tallyspark.workspace import (
    ensure_checkpoint_dir,
    new_work_dir_path,
    shuffles_released,
    materialize,
)

MEMBERS_PER_BLOCK = 512
# Texts are weighted as one member per this many bytes, which also bounds a block's size in bytes.
BYTES_PER_MEMBER = 8 << 10
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Signatures store one byte per min-hash and are compared in batches.
SIGNATURE_BYTES = 256
SIGNATURE_BATCH = 32
SHINGLES_PER_CHUNK = 512
# Signature-only members are small, so a block holds this many times as many of them.
SIGNATURES_PER_MEMBER = 8
PAIRS_PER_CHUNK = 1 << 20
MAX_BROADCAST_NODES = 500_000

PROJECTIONS_PER_CHUNK = 1 << 20
# LSH tables are tuned on the pairwise distances in a sample of about this many vectors.
VECTOR_SAMPLE_SIZE = 1_000
# Shuffle bytes per packed cell, and the overhead per vector in a shared cell.
BYTES_PER_CELL = 6
BYTES_PER_CELL_MEMBER = 100
# Target shuffle size for one pass over a subset of tables, as a multiple of the vectors' size.
SHUFFLE_PER_PASS = 2

# Cell and node ids are shuffled as arrays of their low bits, keyed by their common high bits.
CELL_BITS = 31
NODE_BITS = 15
VECTORS_PER_CELL_RANGE = 1 << 20


def tile_buckets(members: DataFrame) -> DataFrame:
    """Split buckets into bounded-size tiles so that each candidate pair falls in one tile.

    ``members`` has ``bucket``, ``node`` and any extra columns. Members flagged ``settled`` need not
    be compared with each other. ``n_open`` and ``n_settled`` are the per-bucket counts of unflagged
    and flagged members.

    Open and settled members are hash-partitioned into separate blocks. A tile is one open block,
    alone or paired with another block. Each output row holds a tile's ``bucket`` and ``members``.
    A member's ``side`` is 1 or 2 in a two-block tile, and 0 in a single-block tile.
    """
    n_open_blocks = F.ceil(F.col("n_open") / MEMBERS_PER_BLOCK)
    n_settled_blocks = F.ceil(F.col("n_settled") / MEMBERS_PER_BLOCK)
    block_id = F.when(
        F.col("settled"), n_open_blocks + F.pmod(F.xxhash64("node"), n_settled_blocks)
    ).otherwise(F.pmod(F.xxhash64("node"), n_open_blocks))
    n_partners = n_open_blocks + F.when(F.col("settled"), 0).otherwise(n_settled_blocks)

    block, partner = F.col("block"), F.col("partner")
    side = F.when(block == partner, 0).when(block < partner, 1).otherwise(2)
    member_columns = members.drop("bucket", "settled", "n_open", "n_settled").columns
    return (
        members.withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            "bucket",
            F.least(block, partner).alias("low"),
            F.greatest(block, partner).alias("high"),
            F.struct(side.alias("side"), *member_columns).alias("member"),
        )
        .repartition("bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .agg(F.collect_list("member").alias("members"))
        .select("bucket", "members")
    )


def build_tile_pair_mask(members: pa.StructArray) -> np.ndarray:
    """Return a square boolean mask that selects each of a tile's candidate pairs once."""
    side = members.field("side").to_numpy()
    rank = side if side.any() else np.arange(len(side))
    return rank[:, None] < rank


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    node_roots = connected_components(edges, ENDPOINT_COLUMNS).toDF("node", "root")
    components = (
        node_roots.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_rows"))
        .checkpoint()
    )
    assignments = salted_join(
        node_roots, components.drop("n_rows"), ["root"], components, "inner"
    )
    return nodes.join(assignments.drop("root"), "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


class MinHash:
    """MinHash signatures with LSH banding, sequential pruning and exact Jaccard verification.

    The ``miss_probability`` budget is split evenly between banding and the sequential test,
    BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
    """

    def __init__(
        self, shingle_words: int, threshold: float, miss_probability: float, seed: int
    ):
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator()
        rng = np.random.default_rng(seed)
        self.multipliers = rng.integers(0, 2**32, SIGNATURE_BYTES, dtype=np.uint32) | 1

        # Account for different min-hashes colliding when reduced to one byte.
        p_match = threshold + (1 - threshold) / 256
        # Wider bands give fewer false positives; use the widest for which enough bands still fit.
        for width in range(SIGNATURE_BATCH, 3, -1):
            n_bands = math.ceil(
                math.log(miss_probability / 2) / math.log1p(-(p_match**width))
            )
            if n_bands * width <= SIGNATURE_BYTES:
                self.band_width, self.n_bands = width, n_bands
                break
        else:
            raise ValueError(
                "signatures are too short for this threshold and miss probability"
            )

        # With a uniform prior, after m matches in n bytes, the posterior probability of reaching
        # the threshold equals P(Binomial(n + 1, p_match) <= m).
        prefix_lengths = range(SIGNATURE_BATCH, SIGNATURE_BYTES + 1, SIGNATURE_BATCH)
        self.fewest_agreements = {}
        for n in prefix_lengths:
            pmf = [
                math.comb(n + 1, m) * p_match**m * (1 - p_match) ** (n + 1 - m)
                for m in range(n + 1)
            ]
            is_below_cutoff = np.cumsum(pmf) < miss_probability / 2 / len(
                prefix_lengths
            )
            self.fewest_agreements[n] = min(np.count_nonzero(is_below_cutoff), n)

    def sketch(self, text: bytes) -> tuple[int, bytes]:
        """Return a text's distinct shingle count and MinHash signature."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return 0, b""
        shingle_size = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - shingle_size + 1, dtype=np.uint64)
        for offset in range(shingle_size):
            shingles = (
                shingles + word_hashes[offset : offset + len(shingles)]
            ) * HASH_MULTIPLIER
        shingles.sort()
        shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]

        # Multiplying by an odd number permutes the 32-bit values.
        values = (shingles >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(SIGNATURE_BYTES, 2**32 - 1, dtype=np.uint32)
        for start in range(0, len(values), SHINGLES_PER_CHUNK):
            permuted = values[start : start + SHINGLES_PER_CHUNK] * self.multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (
            len(shingles),
            (min_hashes * HASH_MULTIPLIER >> 56).astype(np.uint8).tobytes(),
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the ``left``, ``right`` pairs that pass the sequential test."""
        active = np.arange(len(left))
        n_matches = np.zeros(len(left), dtype=np.int64)
        for end, min_matches in self.fewest_agreements.items():
            batch = signatures[:, end - SIGNATURE_BATCH : end]
            n_matches += np.count_nonzero(
                batch[left[active]] == batch[right[active]], axis=1
            )
            active = active[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
            if not len(active):
                break
        return active

    def thinned(
        self, left_sigs: np.ndarray, right_sigs: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Prune a candidate pair mask using the first signature batches, while many pairs remain.

        Comparing one byte across all pairs at once is far cheaper than gathering bytes per pair.
        """
        n_matches = np.zeros(mask.shape, dtype=np.uint8)
        for end, min_matches in self.fewest_agreements.items():
            if end > 255 or np.count_nonzero(mask) < max(mask.size // 100, 1000):
                break
            batch = slice(end - SIGNATURE_BATCH, end)
            for left_col, right_col in zip(
                left_sigs[:, batch].T, right_sigs[:, batch].T.copy()
            ):
                n_matches += (left_col[:, None] == right_col).view(np.uint8)
            mask = mask & (n_matches >= min_matches)
        return mask

    def surviving_pairs(
        self, tile: pa.StructArray, bucket: int
    ) -> Iterator[np.ndarray]:
        """Yield a tile's pairs that pass signature pruning, as (2, n) arrays of row indices."""
        side, roots = (tile.field(name).to_numpy() for name in ("side", "root"))
        packed = b"".join(tile.field("signature").to_numpy(zero_copy_only=False))
        signatures = np.frombuffer(packed, np.uint8).reshape(-1, SIGNATURE_BYTES)
        all_rows = np.flatnonzero(side != 2)
        cols = np.flatnonzero(side != 1)
        chunk_size = PAIRS_PER_CHUNK // max(len(cols), 1) + 1
        for start in range(0, len(all_rows), chunk_size):
            rows = all_rows[start : start + chunk_size]
            mask = (roots[rows, None] != roots[cols]) & (
                side.any() | (rows[:, None] < cols)
            )
            left, right = np.nonzero(
                self.thinned(signatures[rows], signatures[cols], mask)
            )
            left, right = rows[left], cols[right]
            active = self.plausible(signatures, left, right)

            # A pair that collides in several bands is verified only in the first.
            for band in range(bucket % self.n_bands):
                if len(active):
                    band_sig = signatures[:, band * self.band_width :][
                        :, : self.band_width
                    ]
                    active = active[
                        (band_sig[left[active]] != band_sig[right[active]]).any(axis=1)
                    ]
            if len(active):
                yield np.stack([left[active], right[active]])

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def confirm(
        self, texts: pa.Array, groups: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the row pairs whose exact Jaccard similarity meets the threshold.

        ``left`` must be sorted. Pairs are skipped if their rows have the same value in ``groups``
        or are connected by previously yielded pairs.
        """
        vocab = defaultdict(itertools.count().__next__)
        shingle_ids = {
            row: np.fromiter(
                map(vocab.__getitem__, self.shingles(texts[row].as_py())), np.int32
            )
            for row in np.union1d(left, right).tolist()
        }
        groups = groups.copy()
        is_in_set = np.zeros(len(vocab), dtype=bool)
        rows, starts = np.unique(left, return_index=True)
        for row, candidates in zip(rows.tolist(), np.split(right, starts[1:])):
            candidates = candidates[groups[candidates] != groups[row]]
            if not len(candidates):
                continue
            candidate_sets = [
                shingle_ids[candidate] for candidate in candidates.tolist()
            ]
            sizes = np.array([len(candidate_set) for candidate_set in candidate_sets])
            is_in_set[shingle_ids[row]] = True
            is_shared = is_in_set[np.concatenate(candidate_sets)]
            is_in_set[shingle_ids[row]] = False

            n_intersection = np.add.reduceat(
                is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
            )
            n_union = len(shingle_ids[row]) + sizes - n_intersection
            numerator, denominator = self.threshold.as_integer_ratio()
            matches = candidates[n_intersection * denominator >= n_union * numerator]
            groups[np.isin(groups, groups[matches])] = groups[row]
            yield from zip(itertools.repeat(row), matches.tolist())


def prune_tiles(
    tiles: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the ``bucket`` and ``node`` of members that have a candidate pair after pruning."""
    for batch in tiles:
        candidates = []
        for bucket, tile in zip(batch["bucket"].to_pylist(), batch["members"]):
            rows = set().union(
                *map(np.unique, minhash.surviving_pairs(tile.values, bucket))
            )
            nodes = tile.values.field("node").to_numpy()
            candidates.extend((bucket, nodes[row]) for row in rows)
        if candidates:
            yield pa.record_batch(
                list(np.array(candidates).T), names=["bucket", "node"]
            )


def link_text_tiles(
    tiles: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's pairs that pass signature pruning, and yield the matches as edges."""
    for batch in tiles:
        edges = []
        for bucket, tile in zip(batch["bucket"].to_pylist(), batch["members"]):
            nodes, roots = (
                tile.values.field(name).to_numpy() for name in ("node", "root")
            )
            for left, right in minhash.surviving_pairs(tile.values, bucket):
                matches = minhash.confirm(tile.values.field("text"), roots, left, right)
                edges.extend((nodes[u], nodes[v]) for u, v in matches)
        if edges:
            yield pa.record_batch(list(np.array(edges).T), names=["u", "v"])


def build_pivot_buckets(members: DataFrame, n_bands: int) -> DataFrame:
    """Regroup members into one bucket per pivot, where each is compared only with the pivot."""
    pivot_members = members.select(
        (F.col("pivot") * n_bands).alias("bucket"),
        "node",
        F.col("node").alias("root"),
        "weight",
        (F.col("node") != F.col("pivot")).alias("settled"),
    ).distinct()
    bucket_sizes = (
        pivot_members.groupBy("bucket")
        .agg(F.sum("weight").alias("n_rows"))
        .checkpoint()
    )
    counts = bucket_sizes.toDF("bucket", "n_settled").withColumn("n_open", F.lit(1))
    return salted_join(
        pivot_members.drop("weight"), counts, ["bucket"], bucket_sizes, "inner"
    )


def find_unconnected_buckets(
    members: DataFrame, edges: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return buckets that span multiple components, flagging the largest in each as ``settled``."""
    members = (
        members.join(
            connected_components(edges, ENDPOINT_COLUMNS).toDF("node", "root"),
            "node",
            "left",
        )
        .select("bucket", "node", F.coalesce("root", "node").alias("root"), "weight")
        .checkpoint()
    )
    unconnected_buckets = (
        members.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "root")).alias("largest"),
        )
        .filter(F.col("largest.weight") < F.col("total"))
    )
    return salted_join(members, unconnected_buckets, ["bucket"], sizes, "inner").select(
        "bucket",
        "node",
        "root",
        (F.col("root") == F.col("largest.root")).alias("settled"),
        (F.col("total") - F.col("largest.weight")).alias("n_open"),
        F.col("largest.weight").alias("n_settled"),
    )


def prune_buckets(buckets: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep members with a pair that passes the sequential test, without shuffling any text."""
    buckets = buckets.checkpoint()
    counts = {
        name: F.ceil(F.col(name) / SIGNATURES_PER_MEMBER)
        for name in ("n_open", "n_settled")
    }
    tiles = tile_buckets(
        buckets.withColumns(counts).join(nodes.select("node", "signature"), "node")
    )
    prune_fn = functools.partial(prune_tiles, minhash=minhash)
    candidates = tiles.mapInArrow(prune_fn, "bucket long, node long")
    return buckets.drop(*counts).join(candidates, ["bucket", "node"], "left_semi")


def verify_texts(
    survivors: DataFrame, nodes: DataFrame, rows: DataFrame, minhash: MinHash
) -> DataFrame:
    """Join the candidates in ``survivors`` to their texts and return verified edges per bucket."""
    metrics = Observation()
    weight = F.col("weight")
    is_settled = F.col("settled")
    survivors = (
        survivors.join(
            nodes.select("node", "signature", "weight", "digest", "first_id"), "node"
        )
        .observe(metrics, F.count("*").alias("n"))
        .checkpoint()
    )
    bucket_sizes = survivors.groupBy("bucket").agg(
        F.sum(F.when(~is_settled, weight).otherwise(0)).alias("n_open"),
        F.sum(F.when(is_settled, weight).otherwise(0)).alias("n_settled"),
        F.count("*").alias("n_rows"),
    )
    lookup = survivors.select(
        "node", F.col("digest").alias("wanted"), "first_id"
    ).distinct()
    join_cond = (F.col("wanted") == F.col("digest")) & F.col("first_id").eqNullSafe(
        F.col("doc_id")
    )
    texts = (
        rows.select("digest", "doc_id", "text")
        .join(
            F.broadcast(lookup) if metrics.get["n"] <= MAX_BROADCAST_NODES else lookup,
            join_cond,
        )
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    members = survivors.drop("weight", "digest", "first_id")
    members = salted_join(
        members, bucket_sizes.drop("n_rows"), ["bucket"], bucket_sizes, "inner"
    )
    link_fn = functools.partial(link_text_tiles, minhash=minhash)
    return (
        tile_buckets(members.join(texts, "node"))
        .mapInArrow(link_fn, "u long, v long")
        .checkpoint()
    )


def link_similar_texts(
    nodes: DataFrame, rows: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough ``u``, ``v`` edges between similar ``nodes`` to connect each component."""
    # The bucket id encodes its band: bucket % n_bands == band.
    band = F.col("band")
    band_bytes = F.substring(
        "signature", band * minhash.band_width + 1, minhash.band_width
    )
    bucket = F.shiftrightunsigned(F.xxhash64(band_bytes), 16) * minhash.n_bands + band
    banded = (
        nodes.filter(F.col("n_shingles") > 0)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(minhash.n_bands - 1))))
        .select(bucket.alias("bucket"), "node", "weight")
    )
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("n_rows"), F.min("node").alias("pivot"))
        .filter(F.col("n_rows") > 1)
        .checkpoint()
    )
    members = salted_join(
        banded, buckets.drop("n_rows"), ["bucket"], buckets, "inner"
    ).checkpoint()

    def find_edges(buckets: DataFrame) -> DataFrame:
        return verify_texts(
            prune_buckets(buckets, nodes, minhash), nodes, rows, minhash
        )

    pivot_edges = find_edges(build_pivot_buckets(members, minhash.n_bands))
    return pivot_edges.union(
        find_edges(find_unconnected_buckets(members, pivot_edges, buckets))
    )


def group_similar_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Adds ``n_shingles``, ``component_id`` (the minimum
    ``doc_id`` in the connected component), ``kept`` (whether that is the row's own id) and
    ``copy``. There are no false positive edges. A pair at the threshold is missed with probability
    about ``miss_probability``, and more similar pairs far less often.

    Bucket members are first compared with a single pivot, which connects even a very large group of
    near duplicates in linear time. Candidate pairs still in different components are compared next.
    Both passes prune by signature first and shuffle only the remaining candidates' texts.

    A null, empty or whitespace-only text has no shingles and forms its own component. Long texts
    are not truncated. Rows with duplicate ids are each evaluated by their own text; those that also
    share a text get the same result, and ``copy`` numbers them from 0. A row with a null id is
    matched normally, but never supplies a component id and is never kept. Other columns pass
    through, unless overwritten by an added column of the same name. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold < 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "shingle_words must be positive, and both ratios between 0 and 1"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    minhash = MinHash(shingle_words, threshold, miss_probability, seed)

    @F.arrow_udf("n_shingles long, signature binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sketch_type = pa.struct({"n_shingles": pa.int64(), "signature": pa.binary()})
        return pa.array([minhash.sketch(text.as_py()) for text in texts], sketch_type)

    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.drop("n_shingles", "component_id", "copy", "kept").select(
        F.struct("*").alias("document"),
        "doc_id",
        text.alias("text"),
        F.unhex(F.sha2(text, 256).substr(1, 32)).alias("digest"),
    )
    weight = F.least(
        F.ceil(F.length("text") / BYTES_PER_MEMBER), F.lit(MEMBERS_PER_BLOCK // 2)
    )
    with shuffles_released(docs.sparkSession):
        sketches = rows.select(
            "digest",
            "doc_id",
            weight.alias("weight"),
            sketch_udf("text").alias("sketch"),
        ).checkpoint()
        nodes = (
            sketches.groupBy(
                "digest", "weight", "sketch.n_shingles", "sketch.signature"
            )
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
            .withColumn("node", F.monotonically_increasing_id())
            .checkpoint()
        )
        labeled_nodes = assign_component_ids(
            nodes, link_similar_texts(nodes, rows, minhash)
        )

    components = labeled_nodes.select("digest", "n_shingles", "component_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    # Assign components to exact duplicates using narrow rows, then join back to the documents on a
    # key that duplicate texts do not skew. Only rows with the same id and text share that key.
    row_key = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.hex("digest")
    )
    assignments = salted_join(
        sketches.select("digest", "doc_id").distinct(),
        components,
        ["digest"],
        nodes,
        "inner",
    ).select(row_key.alias("row_key"), "n_shingles", component_id.alias("component_id"))
    copy_index = (
        F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0))) - 1
    )
    return (
        rows.select("document", row_key.alias("row_key"))
        .join(assignments, "row_key")
        .select("document.*", "n_shingles", "component_id", copy_index.alias("copy"))
        .withColumn(
            "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
        )
    )


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on word bigrams."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return group_similar_texts(docs, shingle_words=2).drop("text", "copy")


class PStableLSH:
    """LSH tables of quantized Gaussian projections (Datar, Immorlica, Indyk and Mirrokni, 2004).

    Each table has enough projections that a vector collides with about 0.1 orthogonal vectors on
    average, regardless of dataset size. The number of tables is set to meet ``miss_probability``.

    Real embeddings are much closer together. ``distance_histogram`` holds pairs of a distance and
    the mean number of neighbors at that distance, and is used to choose the projection count that
    minimizes shuffle size. Tables are split into ``passes`` so that the size of each shuffle does
    not grow with the number of tables.
    """

    def __init__(
        self,
        n_vectors: int,
        threshold: float,
        miss_probability: float,
        seed: int,
        distance_histogram: Sequence[tuple[float, float]] = (),
        vector_bytes: int = 0,
    ):
        distance = math.sqrt(2 - 2 * threshold)
        self.seed, self.width = seed, 4 * distance
        p_near, p_orthogonal = (
            self.collision_probability(d) for d in (distance, math.sqrt(2))
        )
        min_projections = math.ceil(
            math.log(10 * max(n_vectors, 1)) / -math.log(p_orthogonal)
        )

        def compute_n_tables(n_projections: int) -> int:
            return math.ceil(
                math.log(miss_probability) / math.log1p(-(p_near**n_projections))
            )

        def estimate_bytes(n_projections: int) -> float:
            n_collisions = sum(
                n * self.collision_probability(d) ** n_projections
                for d, n in distance_histogram
            )
            n_copies = -math.expm1(-n_collisions) + n_collisions / MEMBERS_PER_BLOCK
            bytes_per_table = BYTES_PER_CELL + n_copies * (
                vector_bytes + BYTES_PER_CELL_MEMBER
            )
            return compute_n_tables(n_projections) * bytes_per_table

        self.n_projections = min(
            range(min_projections, 4 * min_projections), key=estimate_bytes
        )
        self.n_tables = compute_n_tables(self.n_projections)
        target_bytes = SHUFFLE_PER_PASS * (vector_bytes + BYTES_PER_CELL_MEMBER)
        n_passes = min(
            math.ceil(estimate_bytes(self.n_projections) / target_bytes), self.n_tables
        )
        self.passes = np.array_split(np.arange(self.n_tables), n_passes)
        self.n_cells = (
            math.ceil(max(n_vectors, 1) / VECTORS_PER_CELL_RANGE) << CELL_BITS
        )
        self.drawn: dict[int, tuple[np.ndarray, ...]] = {}

    def collision_probability(self, distance: float) -> float:
        """Return the probability that two points ``distance`` apart collide in one projection."""
        ratio = self.width / distance
        correction = math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
        return math.erf(ratio / math.sqrt(2)) - correction

    def cells(
        self, vectors: np.ndarray, tables: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash each normalized vector to a cell id in ``[0, n_cells)`` for each of ``tables``."""
        dimension = vectors.shape[1]
        shape = (self.n_tables, self.n_projections)
        if dimension not in self.drawn:
            rng = np.random.default_rng(self.seed)
            self.drawn[dimension] = (
                rng.standard_normal((dimension, *shape)) / self.width,
                rng.random(shape),
                rng.integers(0, 2**63, shape),
            )
        directions, offsets, weights = (
            params[..., tables, :] for params in self.drawn[dimension]
        )
        directions = directions.reshape(dimension, -1)
        offsets = offsets.ravel()
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        n_chunks = len(unit_vectors) * len(offsets) // PROJECTIONS_PER_CHUNK + 1
        cells = []
        for chunk in np.array_split(unit_vectors, n_chunks):
            bins = np.floor(chunk @ directions + offsets).astype(np.int64)
            cells.append(
                (bins.reshape(-1, *weights.shape) * weights).sum(axis=2) % self.n_cells
            )
        return np.concatenate(cells)


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two to avoid overflow or underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def tune_lsh_tables(
    nodes: DataFrame, threshold: float, miss_probability: float, seed: int
) -> PStableLSH:
    """Return a ``PStableLSH`` tuned on sampled distances between vectors with the same label.

    The sample affects only the cost of the search. Every vector is hashed, and the recall target is
    the same for any number of projections.
    """
    n_vectors = nodes.count()
    is_sampled = F.pmod(F.xxhash64("digest"), n_vectors // VECTOR_SAMPLE_SIZE + 1) == 0
    groups = defaultdict(list)
    for label, embedding in (
        nodes.filter(is_sampled).select("label", "embedding").collect()
    ):
        groups[repr(label), len(embedding)].append(embedding)

    # Exclude pairs just beyond the threshold, which collide in some table regardless of its size.
    bins = np.geomspace(min(1.5 * math.sqrt(2 - 2 * threshold), 1.9), 2, 40)
    n_pairs = np.zeros(len(bins) - 1)
    n_sampled = sum(map(len, groups.values()))
    for embeddings in groups.values():
        unit_vectors = to_scaled_matrix(pa.array(embeddings))
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        n_pairs += np.histogram(
            np.sqrt(np.abs(2 - 2 * unit_vectors @ unit_vectors.T)), bins
        )[0]
    histogram = zip(
        np.sqrt(bins[:-1] * bins[1:]), n_pairs * n_vectors / max(n_sampled, 1) ** 2
    )
    vector_bytes = 4 * max((dimension for _, dimension in groups), default=0)
    return PStableLSH(
        n_vectors, threshold, miss_probability, seed, list(histogram), vector_bytes
    )


def find_shared_cells(
    nodes: DataFrame, hashing: PStableLSH, tables: np.ndarray
) -> DataFrame:
    """Return ``cell``, ``node`` rows for the cells in ``tables`` that hold more than one node.

    Cell ids are numbered consecutively across all tables. Most cells hold a single node, so entries
    are packed into six bytes each for the shuffle, and only shared cells are expanded into rows.
    """

    def pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = PROJECTIONS_PER_CHUNK // len(tables) + 1
        for batch in (
            b[i : i + chunk_size] for b in batches for i in range(0, len(b), chunk_size)
        ):
            cells = np.zeros((len(batch), len(tables)), dtype=np.int64)
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                rows = np.flatnonzero(dimensions == dimension)
                cells[rows] = hashing.cells(
                    to_scaled_matrix(batch["embedding"].take(rows)), tables
                )
            cells = (cells + batch["label_shift"].to_numpy()[:, None]) % hashing.n_cells
            cells = (cells + tables * hashing.n_cells).ravel()
            order = np.argsort(cells)
            cells = cells[order]
            node_ids = batch["node"].to_numpy()[order // len(tables)]

            # Two nodes per hot cell stay unsalted so that collisions with other batches are found.
            # The rest (at least two) get a per-batch salt, so no task collects an entire hot cell.
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            counts = np.diff(starts, append=len(cells))
            is_salted = np.repeat(counts >= 4, counts)
            is_salted[starts[counts >= 4, None] + [0, 1]] = False
            keys = {
                "cell_high": cells >> CELL_BITS,
                "crowd": np.where(is_salted, batch["node"][0].as_py(), -1),
                "node_high": node_ids >> NODE_BITS,
            }
            low_bits = {
                "cell": (cells % (1 << CELL_BITS)).astype(np.int32),
                "node": (node_ids % (1 << NODE_BITS)).astype(np.int16),
            }
            grouped = pa.table(keys | low_bits).group_by(list(keys), use_threads=False)
            yield from grouped.aggregate(
                [("cell", "list"), ("node", "list")]
            ).to_batches()

    def unpack_shared_cells(packed: pa.Table) -> pa.Table:
        packed = packed.combine_chunks().to_batches()[0]
        parent_indices = packed["cell_list"].value_parent_indices().to_numpy()
        cells, node_ids = (
            packed[f"{name}_high"].to_numpy()[parent_indices] << bits
            | packed[f"{name}_list"].flatten().to_numpy()
            for name, bits in (("cell", CELL_BITS), ("node", NODE_BITS))
        )
        _, inverse, counts = np.unique(cells, return_inverse=True, return_counts=True)
        return pa.table({"cell": cells, "node": node_ids}).filter(counts[inverse] > 1)

    label_shift = F.pmod(F.xxhash64("label"), F.lit(hashing.n_cells))
    return (
        nodes.select("node", "embedding", label_shift.alias("label_shift"))
        .mapInArrow(
            pack_cells,
            "cell_high long, crowd long, node_high long,"
            " cell_list array<int>, node_list array<short>",
        )
        .groupBy("cell_high", "crowd")
        .applyInArrow(unpack_shared_cells, "cell long, node long")
    )


def link_vector_tiles(
    tiles: Iterator[pa.RecordBatch], hashing: PStableLSH, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare the vectors in each tile and yield one row per matched node rather than per edge.

    Each row has the node ``u``, the number of input rows it matches as ``n_linked``, and the
    representative ``v`` of its connected component within the tile.
    """
    for batch in tiles:
        results = []
        for table, tile in zip(
            batch["bucket"].field("table").to_pylist(), batch["members"]
        ):
            nodes, row_counts = (
                tile.values.field(name).to_numpy() for name in ("node", "n_rows")
            )
            vectors = to_scaled_matrix(tile.values.field("embedding"))
            norms = np.linalg.norm(vectors, axis=1)
            is_match = vectors @ vectors.T / np.outer(norms, norms) >= threshold
            left, right = np.nonzero(is_match & build_tile_pair_mask(tile.values))
            if not len(left):
                continue
            # A pair that collides in several tables is counted only in the first.
            for cells in hashing.cells(vectors).T[:table]:
                is_new = cells[left] != cells[right]
                left, right = left[is_new], right[is_new]
                if not len(left):
                    break

            src = np.append(left, right)
            dst = np.append(right, left)
            n_linked = np.bincount(src, row_counts[dst], len(nodes)).astype(np.int64)
            roots = np.arange(len(nodes))
            while (roots[left] != roots[right]).any():
                np.minimum.at(roots, src, roots[dst])
                roots = roots[roots]
            results.append(
                np.column_stack([nodes, nodes[roots], n_linked])[n_linked > 0]
            )
        if results:
            yield pa.record_batch(
                list(np.concatenate(results).T), names=["u", "v", "n_linked"]
            )


def link_similar_vectors(
    nodes: DataFrame, hashing: PStableLSH, tables: np.ndarray, threshold: float
) -> DataFrame:
    """Compare ``nodes`` that collide in ``tables`` and return the ``link_vector_tiles`` output."""
    work_dir = new_work_dir_path(nodes.sparkSession, "cells")
    cell_members = materialize(
        find_shared_cells(nodes, hashing, tables), f"{work_dir}/occupants"
    )
    # Similar vectors collide in most tables. A cell with the same nodes as an earlier one adds no
    # pairs, so deduplicate cells by node set to avoid shuffling their vectors again.
    cells = (
        cell_members.groupBy("cell")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("node").alias("first_node"),
            F.bit_xor(F.xxhash64("node")).alias("nodes_hash"),
        )
        .groupBy("n_rows", "first_node", "nodes_hash")
        .agg(F.min("cell").alias("cell"))
        .select("cell", "n_rows")
    )
    cells = materialize(cells, f"{work_dir}/cells")
    table = F.call_function("div", F.col("cell"), F.lit(hashing.n_cells))
    bucket = F.struct(
        table.alias("table"), "cell", "label", F.size("embedding").alias("dimension")
    )
    members = (
        salted_join(
            cell_members, cells.toDF("cell", "n_open"), ["cell"], cells, "inner"
        )
        .join(nodes.select("node", "n_rows", "label", "embedding"), "node")
        .withColumns({"bucket": bucket, "settled": F.lit(False), "n_settled": F.lit(0)})
        .drop("cell", "label")
    )
    link_fn = functools.partial(link_vector_tiles, hashing=hashing, threshold=threshold)
    return (
        tile_buckets(members)
        .mapInArrow(link_fn, "u long, v long, n_linked long")
        .checkpoint()
    )


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_probability: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Group same-``label`` rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the minimum
    ``vec_id`` in the connected component) and ``kept`` (whether that is the row's own id).
    Similarities are exact, in double precision, so there are no false positive edges. A pair at the
    threshold is missed with probability ``miss_probability``, and more similar pairs far less
    often. Counting matches in a group of distinct but nearly equal vectors takes quadratic time,
    distributed across tiles; exact duplicates add no comparisons.

    A row matches nothing if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different dimensions never match. Duplicate rows match
    each other. A row with a null id is matched normally, but never supplies a component id and is
    never kept. Other columns pass through, unless overwritten by an added column of the same name.
    Empty input returns no rows.
    """
    if not 0 < threshold < 1 or not 0 < miss_probability < 1:
        raise ValueError("threshold and miss_probability must lie between 0 and 1")
    ensure_checkpoint_dir(vectors.sparkSession)
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.drop("n_links", "component_id", "kept").select(
        F.struct("*").alias("vector"),
        "vec_id",
        "label",
        "embedding",
        F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256)).alias("digest"),
    )
    with shuffles_released(vectors.sparkSession):
        nodes = (
            rows.groupBy("digest")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("n_rows"),
                F.first("label").alias("label"),
                F.first("embedding").alias("embedding"),
            )
            .withColumns({"node": F.monotonically_increasing_id(), "usable": is_valid})
            .checkpoint()
        )
        valid_nodes = nodes.filter(F.col("usable"))
        lsh = tune_lsh_tables(valid_nodes, threshold, miss_probability, seed)
        pass_results = [
            link_similar_vectors(valid_nodes, lsh, tables, threshold)
            for tables in lsh.passes
        ]
    matches = functools.reduce(DataFrame.union, pass_results)

    degrees = matches.groupBy(F.col("u").alias("node")).agg(
        F.sum("n_linked").alias("n_linked")
    )
    n_links = F.zeroifnull("n_linked") + F.col("n_rows") - 1
    components = (
        assign_component_ids(
            valid_nodes, matches.select("u", "v").filter(F.col("u") != F.col("v"))
        )
        .join(degrees, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    return (
        salted_join(rows, components, ["digest"], nodes, "left", salt_by=["vec_id"])
        .select(
            "vector.*",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn(
            "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
        )
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group within its label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return group_similar_embeddings(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def main(argv: list[str] | None = None) -> None:
    jobs = {"texts": group_similar_texts, "embeddings": group_similar_embeddings}
    parser = argparse.ArgumentParser(
        description="Group near duplicates.", argument_default=argparse.SUPPRESS
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "table", help="Parquet table of doc_id, text or vec_id, embedding, label"
    )
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--threshold", type=float, help="least similarity of a link")
    parser.add_argument(
        "--miss-probability", type=float, help="for a pair at the threshold"
    )
    args = vars(parser.parse_args(argv))
    job_name = args.pop("job")
    input_path = args.pop("table")
    output_path = args.pop("output")

    spark = SparkSession.builder.appName(f"near-duplicate {job_name}").getOrCreate()
    jobs[job_name](spark.read.parquet(input_path), **args).write.parquet(output_path)


if __name__ == "__main__":
    main()
