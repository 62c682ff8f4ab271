"""Deduplicate passages across a corpus using a compacted De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1, so a document is a walk through the graph. A junction is a node where walks merge, branch,
start or end. The path between two junctions does not branch, so a walk that uses one of its edges
uses all of them. One row per path therefore represents all of its windows, and only junction
detection shuffles data for every word (eight bytes each). Splitting walks at junctions follows
Minkin, Pham and Medvedev, "TwoPaCo", 2017.

Documents are partitioned into blocks of bounded size. A position is a block number and a word
offset within that block.

    python -m tallyspark.llm.substrings DOCUMENTS OUTPUT --window 50
"""

import argparse
import hashlib
import itertools
import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Target bytes of input text per document block and per node bucket.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

# Words are delimited by ASCII whitespace, matching bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Block:
    """The documents of one block in corpus order, with their words flattened into one list."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
        self.number = table["block"][0].as_py()
        texts = pc.struct_field(self.table["document"], "text").fill_null("")
        self.texts = texts.cast(pa.large_binary()).to_pylist()
        word_lists = [text.split() for text in self.texts]
        self.words = list(itertools.chain.from_iterable(word_lists))
        self.n_words = np.array([len(words) for words in word_lists], dtype=np.int64)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.words), np.uint64, len(self.words)
        )

    @cached_property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts), dtype=np.int32), self.n_words)

    def nodes(self, size: int, n_buckets: int) -> tuple[np.ndarray, ...]:
        """Return the start offset, key and adjacent words of every n-gram of ``size`` words.

        A key holds the node's bucket in its high 32 bits and a fingerprint in its low 32 bits. The
        previous and next words are returned as hashes, which are 0 at document boundaries.
        """
        rows = np.append(self.row_of_word, -1)
        hashes = np.append(self.word_hashes, np.uint64(0))
        n_ngrams = max(len(self.words) - size + 1, 0)
        ngram_hashes = np.zeros(n_ngrams, dtype=np.uint64)
        for shift in range(size):
            ngram_hashes += hashes[shift : shift + n_ngrams]
            ngram_hashes *= HASH_MULTIPLIER

        starts = np.flatnonzero(rows[:n_ngrams] == rows[size - 1 : size - 1 + n_ngrams])
        ngram_hashes = ngram_hashes[starts]
        keys = ((ngram_hashes >> 32) % n_buckets) << 32 | ngram_hashes & 0xFFFFFFFF
        prev_hashes = hashes[starts - 1] * (rows[starts - 1] == rows[starts])
        next_hashes = hashes[starts + size] * (rows[starts + size] == rows[starts])
        return starts, keys, prev_hashes, next_hashes

    def digests(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return a cryptographic digest of the original words in each span."""
        passages = (
            b" ".join(self.words[start : start + length])
            for start, length in zip(starts.tolist(), lengths.tolist())
        )
        digests = [
            hashlib.blake2b(passage, digest_size=16).digest() for passage in passages
        ]
        return pa.array(digests, pa.binary())


def find_junctions(blocks: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Return the key of every branching node as ``junction``, once per ``block`` containing it.

    Each visit to a node is packed into 64 bits: the node's fingerprint and a hash of the incoming
    and outgoing edges. A node branches if its visits differ. A key collision marks both nodes as
    junctions, which adds an unnecessary split but does not affect the result.
    """

    def pack_visits(docs: pa.Table) -> pa.Table:
        block = Block(docs)
        _, keys, prev_hashes, next_hashes = block.nodes(window - 1, n_buckets)
        order = np.argsort(keys)
        visits = (keys << 32 | (prev_hashes * HASH_MULTIPLIER + next_hashes) >> 32)[
            order
        ]
        keys = keys[order].view(np.int64)

        # Two distinct visits identify a junction, so emit at most two per node, even for hot keys.
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        lowest = np.minimum.reduceat(visits, starts)
        highest = np.maximum.reduceat(visits, starts)
        branching = np.flatnonzero(lowest != highest)
        visits = np.insert(lowest, branching, highest[branching])
        buckets = np.insert(keys[starts], branching, keys[starts[branching]]) >> 32

        bounds = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
        packed = [
            visits[low:high].tobytes() for low, high in itertools.pairwise(bounds)
        ]
        return pa.table(
            {
                "bucket": buckets[bounds[:-1]],
                "block": np.full(len(packed), block.number),
                "visits": pa.array(packed, pa.binary()),
            }
        )

    def find_branching_nodes(bucket: pa.Table) -> pa.Table:
        visits = np.frombuffer(b"".join(bucket["visits"].to_pylist()), np.uint64)
        sorted_visits = np.sort(visits)
        nodes = (sorted_visits >> 32).astype(np.uint32)
        branching = nodes[1:][
            (nodes[1:] == nodes[:-1]) & (sorted_visits[1:] != sorted_visits[:-1])
        ]

        fingerprints = (visits >> 32).astype(np.uint32)
        matches = np.flatnonzero(pc.is_in(fingerprints, pa.array(branching)))
        block_ends = np.cumsum(
            pc.binary_length(bucket["visits"]).to_numpy() // visits.itemsize
        )
        return pa.table(
            {
                "block": bucket["block"].take(
                    np.searchsorted(block_ends, matches, side="right")
                ),
                "junction": bucket["bucket"][0].as_py() << 32
                | fingerprints[matches].astype("i8"),
            }
        )

    return (
        blocks.groupBy("block")
        .applyInArrow(pack_visits, "bucket long, block long, visits binary")
        .groupBy("bucket")
        .applyInArrow(find_branching_nodes, "block long, junction long")
    )


def compact_paths(
    blocks: DataFrame, junctions: DataFrame, window: int, n_buckets: int
) -> DataFrame:
    """Cogroup blocks with their junctions and split each document into non-branching paths.

    Returns one row per path occurrence: the ``path`` hash and ``n_edges``, the occurrence's
    ``doc_id``, ``block`` and ``start``, and the ``previous_start`` of that path in the same block.
    """

    def split_at_junctions(docs: pa.Table, block_junctions: pa.Table) -> pa.Table:
        block = Block(docs)
        starts, keys, prev_hashes, next_hashes = block.nodes(window - 1, n_buckets)
        is_junction = np.asarray(
            pc.is_in(keys.view(np.int64), block_junctions["junction"])
        )
        splits = starts[is_junction | (prev_hashes == 0) | (next_hashes == 0)]
        is_same_doc = np.diff(block.row_of_word[splits]) == 0
        starts, ends = splits[:-1][is_same_doc], splits[1:][is_same_doc]

        passages = (
            block.word_hashes[start : end + window - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        path_hashes = np.fromiter(
            map(xxh3_64_intdigest, passages), np.uint64, len(starts)
        )
        order = np.argsort(path_hashes, kind="stable")
        duplicates = np.flatnonzero(np.diff(path_hashes[order]) == 0)
        prev_starts = np.full(len(path_hashes), -1)
        prev_starts[order[duplicates + 1]] = starts[order[duplicates]]
        return pa.table(
            {
                "path": path_hashes.view(np.int64),
                "n_edges": ends - starts,
                "doc_id": block.table["doc_id"].take(block.row_of_word[starts]),
                "block": np.full(len(path_hashes), block.number),
                "start": starts,
                "previous_start": pa.array(prev_starts, mask=prev_starts < 0),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(junctions.groupBy("block"))
        .applyInArrow(
            split_at_junctions,
            "path long, n_edges long, doc_id long, block long, start long, previous_start long",
        )
    )


def repeated_spans(paths: DataFrame, window: int) -> DataFrame:
    """Return each duplicate span's position, length (``n_words``) and source position.

    Every occurrence of a path after the first uses an earlier one as its source: the previous one
    in its block, or otherwise the first in another block. Only those first occurrences are shuffled
    to the same task. This limits skew: even a passage in a third of all documents sends that task
    one row per block, and no source is referenced more than twice.
    """
    has_local_source = F.col("previous_start").isNotNull()
    # Occurrences with a local source need no lookup, so salt by start to spread them across tasks.
    path_window = Window.partitionBy(
        "path", F.when(has_local_source, F.col("start"))
    ).orderBy(F.asc_nulls_last("doc_id"), "block", "start")
    src_start = F.coalesce("previous_start", F.lag("start").over(path_window))
    src_block = F.when(has_local_source, F.col("block")).otherwise(
        F.lag("block").over(path_window)
    )
    duplicates = paths.select(
        "block",
        "start",
        "n_edges",
        src_block.alias("source_block"),
        (src_start - F.col("start")).alias("shift"),
    ).filter(F.col("source_block").isNotNull())

    # Merge paths that are contiguous in both the duplicate and its source (gaps and islands).
    # Within one span, a path's end minus the running total of edges is constant.
    running_window = (
        Window.partitionBy("source_block")
        .orderBy("block", "shift", "start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span_key = F.col("start") + F.col("n_edges") - F.sum("n_edges").over(running_window)
    return (
        duplicates.withColumn("chain", span_key)
        .groupBy("source_block", "block", "shift", "chain")
        .agg(
            F.min("start").alias("start"),
            (F.sum("n_edges") + window - 1).alias("n_words"),
        )
        .withColumn("source_start", F.col("start") + F.col("shift"))
        .select("block", "start", "n_words", "source_block", "source_start")
    )


def remove_verified_spans(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each span from its document if the digest of its words matches its source's."""

    def compute_source_digests(docs: pa.Table, candidates: pa.Table) -> pa.Table:
        starts = candidates["source_start"].to_numpy()
        lengths = candidates["n_words"].to_numpy()
        digests = Block(docs).digests(starts, lengths)
        return candidates.select(["block", "start", "n_words"]).append_column(
            "digest", digests
        )

    def remove_spans(docs: pa.Table, candidates: pa.Table) -> pa.Table:
        block = Block(docs)
        starts = candidates["start"].to_numpy()
        lengths = candidates["n_words"].to_numpy()
        verified = np.flatnonzero(
            pc.equal(candidates["digest"], block.digests(starts, lengths))
        )
        is_removed = np.zeros(len(block.words), dtype=bool)
        for start, length in zip(starts[verified].tolist(), lengths[verified].tolist()):
            is_removed[start : start + length] = True
        n_removed = np.bincount(
            block.row_of_word[is_removed], minlength=len(block.texts)
        )

        # Remove each word with its trailing whitespace to preserve the remaining text's layout.
        deduped_texts = [None] * len(block.texts)
        doc_ends = np.cumsum(block.n_words)
        for row in np.flatnonzero(n_removed):
            chars = np.frombuffer(block.texts[row], np.uint8)
            is_space = np.append(True, IS_SPACE[chars])
            word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
            widths = np.diff(word_starts[1:], prepend=0, append=len(chars))
            keep_mask = ~is_removed[doc_ends[row] - block.n_words[row] : doc_ends[row]]
            deduped_texts[row] = chars[np.repeat(keep_mask, widths)].tobytes()
        return pa.table(
            {
                "document": block.table["document"],
                "shortened": pa.array(deduped_texts, pa.binary()),
                "n_words": block.n_words,
                "n_removed": n_removed,
            }
        )

    spans_with_digests = (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("source_block"))
        .applyInArrow(
            compute_source_digests,
            "block long, start long, n_words long, digest binary",
        )
    )
    schema = blocks.select("document").schema
    schema = (
        schema.add("shortened", "binary")
        .add("n_words", "long")
        .add("n_removed", "long")
    )
    text = F.coalesce(F.col("shortened").cast("string"), "document.text")
    return (
        blocks.groupBy("block")
        .cogroup(spans_with_digests.groupBy("block"))
        .applyInArrow(remove_spans, schema)
        .withColumn("document", F.col("document").withField("text", text))
        .select("document.*", "n_words", "n_removed")
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every n-gram of ``window`` words that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts at a smaller offset
    in the same document. N-grams are matched on the original input, without normalization. Adds
    ``n_words`` and ``n_removed``. Every span is verified before removal, so a hash collision can at
    worst leave a duplicate in place; this happens at about one junction in four billion.

    Null, empty and short texts are unchanged, and a fully duplicated text becomes empty. Long texts
    are not truncated. Null ids sort last. Rows with the same id are separate documents, ordered by
    a hash of their text; among identical rows, one keeps its words. Other columns are preserved;
    existing ``n_words`` and ``n_removed`` columns are overwritten.
    """
    if window < 2:
        raise ValueError(f"window must be at least 2, got {window}")
    docs = docs.drop("n_words", "n_removed")
    # Add a per-row overhead so that blocks of empty texts are also bounded.
    n_bytes = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    n_buckets = math.ceil(n_bytes / BUCKET_BYTES)

    # Assign blocks by row hash range so that the order of duplicate ids is independent of the
    # number of blocks. All four passes over the blocks reuse the same shuffle.
    blocks = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("long"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("row_hash"),
    ).withColumn("block", F.shiftright(F.shiftright("row_hash", 32) * n_blocks, 31))

    junctions = find_junctions(blocks, window, n_buckets)
    paths = compact_paths(blocks, junctions, window, n_buckets)
    return remove_verified_spans(blocks, repeated_spans(paths, window))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    remaining_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Remove repeated passages from documents."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--window", type=int, default=20, help="words in the shortest repeat"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("remove repeated passages").getOrCreate()
    docs = spark.read.parquet(args.documents)
    remove_repeated_passages(docs, args.window).write.parquet(args.output)


if __name__ == "__main__":
    main()
