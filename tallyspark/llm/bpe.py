"""Encode texts with a byte-level BPE vocabulary, and decode token ids, in Spark expressions.

The vocabulary is a rank file in tiktoken's format: each line holds a base64-encoded token and its
rank, which is also its id. Only the driver needs access to the file.

    python -m tallyspark.llm.bpe encode DOCUMENTS RANK_FILE OUTPUT
    python -m tallyspark.llm.bpe decode TOKENS RANK_FILE OUTPUT
"""

import argparse
import base64
import heapq
import itertools
import json
import os
import re
import string
from collections import defaultdict, deque
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, ShortType

from tallyspark.llm.tokens import (
    BATCH_BYTES,
    WORD_BOUNDARIES,
    dictionary_encode_words,
    rebatch_documents,
    iter_word_batches,
)
from tallyspark.workspace import ensure_checkpoint_dir

# The GPT-2 pre-tokenization pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No match spans the end of a word, or an ASCII letter followed by punctuation.
SAFE_SPLIT_BOUNDARIES = WORD_BOUNDARIES.copy()
SAFE_SPLIT_BOUNDARIES[
    np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
] = True

# During encoding, a word is an array of parts, one bit-packed long per token. From high to low
# bits, a part holds a flag (0 if the token can merge with the next), the merged token's code, and
# the token's own code. The smallest part therefore merges first. A code is a token id plus 1.
CODE_BITS = 18
NO_MERGE = 1 << 2 * CODE_BITS
# Merging is quadratic in match length, so matches longer than this are split into chunks first.
LONG_MATCH_BYTES = 128
PIECE_BYTES = 16
# A byte that never occurs in UTF-8. It pads words so that every real token has two neighbors.
PADDING = b"\xff"
# A pre-tokenized word: one byte array for each match of the split pattern.
SPLIT_WORD_TYPE = ArrayType(ArrayType(ShortType()))

# Together these bound the broadcast dictionary at about 100 MB; on prose it is a quarter of that.
MAX_COMMON_WORDS = 750_000
MAX_COMMON_WORD_BYTES = 24
# Words are ranked by frequency level: log-scale count buckets (steps), each subdivided by hash.
STEPS_PER_DOUBLING = 4
LEVELS_PER_STEP = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Return the rank of every token in a rank file."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no token"
        )
    if max(ranks.values()) + 1 >= 1 << CODE_BITS:
        raise ValueError(f"{path} has ids of more than {CODE_BITS} bits")
    return ranks


def build_merge_table(codes: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """Map each mergeable (left, right) pair of codes to the code of the merged token.

    A token's bytes merge in the same order in any context as they do in isolation. No other split
    into two tokens can occur, so each merged token always comes from the same pair.
    """
    merges = {}
    for token, code in codes.items():
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            merged_codes = [
                codes.get(a + b, NO_MERGE) for a, b in itertools.pairwise(parts)
            ]
            index = merged_codes.index(min(merged_codes))
            if merged_codes[index] == NO_MERGE:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) == 2 and PADDING not in token:
            merges[codes[parts[0]], codes[parts[1]]] = code
    return merges


def build_merge_hash_table(
    merges: dict[tuple[int, int], int], n_codes: int
) -> tuple[list[int], list[int]]:
    """Build a perfect hash table from code pairs to merged codes, stored as two arrays.

    Spark would scan a map literal linearly. Here, a pair hashes to the single slot
    ``left + offsets[left ^ right]``, which packs ``left`` in the bits above the merged code. All
    offsets in use are distinct, so a matching ``left`` implies a matching pair.
    """
    buckets = defaultdict(list)
    for left, right in merges:
        buckets[left ^ right].append(left)
    n_offsets = 2 * len(merges) + n_codes
    offsets, slots = [0] * (1 << n_codes.bit_length()), [0] * (n_offsets + n_codes)
    free_offsets = deque(range(1, n_offsets))
    for bucket, left_codes in sorted(buckets.items(), key=lambda entry: -len(entry[1])):
        for _ in range(len(free_offsets)):
            if not any(slots[left + free_offsets[0]] for left in left_codes):
                break
            free_offsets.rotate(-1)
        else:
            free_offsets.appendleft(len(slots))
            slots += [0] * n_codes
        offsets[bucket] = free_offsets.popleft()
        for left in left_codes:
            slots[left + offsets[bucket]] = (
                left << CODE_BITS | merges[left, left ^ bucket]
            )
    return offsets, slots


def apply_bpe_merges(unmerged: Column, offsets: Column, slots: Column) -> Column:
    """Apply BPE merges to an array of parts, one per byte, and return the token ids.

    Each step merges the adjacent pair with the lowest rank, taking the leftmost on a tie, until no
    adjacent pair forms a token.
    """

    def build_part(left: Column, right: Column) -> Column:
        """Look up a pair. One multiply and XOR packs ``left`` and clears the flag on a hit."""
        entry = F.shiftleft(slots[left + offsets[left.bitwiseXOR(right)]], CODE_BITS)
        return (left * (NO_MERGE | 1)).bitwiseXOR(entry)

    def get_code(part: Column) -> Column:
        return part.bitwiseAND((1 << CODE_BITS) - 1)

    def merge_once(parts: Column, n_unchanged: Column) -> Column:
        prev_code = get_code(parts[n_unchanged])
        next_code = get_code(parts[n_unchanged + 3])
        merged = F.shiftright(parts[n_unchanged + 1], CODE_BITS)
        sections = F.array(
            F.slice(parts, 1, n_unchanged),
            F.zip_with(
                F.array(prev_code, merged), F.array(merged, next_code), build_part
            ),
            F.slice(parts, n_unchanged + 4, F.size(parts)),
        )
        return F.flatten(sections)

    def merge_step(parts: Column, _: Column) -> Column:
        n_unchanged = F.array_position(parts, F.array_min(parts)).cast("int") - 2
        # Bind the value through a one-element array so it is evaluated only once.
        merged = F.transform(F.array(n_unchanged), lambda n: merge_once(parts, n))[0]
        return F.when(F.array_min(parts) >= NO_MERGE, parts).otherwise(merged)

    def to_ids(parts: Column) -> Column:
        unpadded = F.slice(parts, 2, F.size(parts) - 3)
        return F.transform(unpadded, lambda part: get_code(part).cast("int") - 1)

    return F.aggregate(
        F.array_repeat(F.lit(0), F.size(unmerged) - 4), unmerged, merge_step, to_ids
    )


def get_char_class_code_points(char_class: str) -> np.ndarray:
    """Return the code points in a character class, according to tiktoken's own Unicode version."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        char_class,
        pat_str=f"{char_class}+",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    all_code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    matched_bytes = bytes(
        encoding.encode_ordinary(all_code_points.tobytes().decode("utf-32-le"))
    )
    return np.frombuffer(matched_bytes.decode().encode("utf-32-le"), "<u4")


def compile_split_pattern(
    class_code_points: list[np.ndarray], max_code_point: int
) -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with these letters, digits and spaces, up to ``max_code_point``."""

    def format_ranges(code_points: np.ndarray) -> str:
        code_points = code_points[code_points <= max_code_point]
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    letters, digits, spaces = map(format_ranges, class_code_points)
    replacements = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{digits}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{digits}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    class_pattern = "|".join(map(re.escape, replacements))
    return re.compile(
        re.sub(class_pattern, lambda match: replacements[match[0]], SPLIT_PATTERN)
    )


def split_at_token_boundaries(match: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Split a long match into short chunks at token boundaries, which no merge crosses.

    The boundaries can depend on the whole match, so its merges are simulated on offsets using a
    heap. The resulting chunks are independent and can be encoded separately.
    """
    ends = dict(enumerate(range(1, len(match) + 1)))
    starts = list(range(-1, len(match)))
    heap = []

    def push_candidate(start: int) -> None:
        if (
            ends.get(start) in ends
            and (merged := match[start : ends[ends[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[merged], start, start + len(merged)))

    for start in range(len(match)):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if ends.get(ends.get(start)) == end:
            del ends[ends[start]]
            ends[start], starts[end] = end, start
            push_candidate(starts[start])
            push_candidate(start)
    chunk_starts = {start // PIECE_BYTES: start for start in reversed(ends)}.values()
    return [
        match[a:b] for a, b in itertools.pairwise([*sorted(chunk_starts), len(match)])
    ]


class Splitter(NamedTuple):
    """Pre-tokenizer with a fast Basic Multilingual Plane pattern and a full Unicode fallback."""

    basic: re.Pattern
    full: re.Pattern
    ranks: dict[bytes, int]

    @classmethod
    def for_ranks(cls, ranks: dict[bytes, int]) -> "Splitter":
        code_points = [
            get_char_class_code_points(name) for name in (r"\p{L}", r"\p{N}", r"\s")
        ]
        return cls(
            compile_split_pattern(code_points, 0xFFFF),
            compile_split_pattern(code_points, 0x10FFFF),
            ranks,
        )

    def split(self, words: pa.Array) -> pa.Array:
        """Return each word's matches of the split pattern, as padded byte arrays."""
        strings = words.to_numpy(zero_copy_only=False)
        word_matches = list(map(self.basic.findall, strings))
        for row in np.flatnonzero(
            pc.match_substring_regex(words, r"[\x{10000}-\x{10FFFF}]")
        ):
            word_matches[row] = self.full.findall(strings[row])
        for row in np.flatnonzero(
            pc.greater(pc.binary_length(words), LONG_MATCH_BYTES)
        ):
            chunks = (
                split_at_token_boundaries(match.encode(), self.ranks)
                for match in word_matches[row]
            )
            word_matches[row] = list(itertools.chain(*chunks))

        matches = pa.array(word_matches, pa.list_(pa.binary()))
        # Pad the end twice, because the last part has no right neighbor and is null.
        padded = pc.binary_join_element_wise(PADDING, matches.values, 2 * PADDING, b"")
        offsets = np.append(0, np.cumsum(pc.binary_length(padded)))
        values = np.frombuffer(
            padded.buffers()[2] or b"", np.uint8, offsets[-1]
        ).astype(np.int16)
        return pa.ListArray.from_arrays(
            matches.offsets, pa.ListArray.from_arrays(offsets, values)
        )


def encode_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Return the token ids of each word in an array of ``Splitter.split`` results."""
    codes = {token: rank + 1 for token, rank in ranks.items()}
    merges = build_merge_table(codes)
    byte_codes = [codes[bytes([byte])] for byte in range(256)]
    byte_pairs = [
        [(merges.get((a, b), 0) << CODE_BITS or NO_MERGE) | a for b in byte_codes]
        for a in byte_codes
    ]
    offsets, slots = build_merge_hash_table(merges, max(codes.values()) + 1)
    # Send each table to the JVM as JSON in one call; the optimizer constant-folds it to a literal.
    # Every reference copies the literal in the plan, so reference each once and pass it down.
    offset_table, slot_table, byte_table = (
        F.from_json(
            F.lit(json.dumps(table, separators=(",", ":"))), "array<array<long>>"
        )
        for table in ([offsets], [slots], byte_pairs)
    )

    def bytes_to_parts(match: Column) -> Column:
        return F.transform(match, lambda byte, i: byte_table[byte][F.get(match, i + 1)])

    def encode_all(offsets: Column, slots: Column) -> Column:
        def encode_word(matches: Column) -> Column:
            unmerged = F.transform(matches, bytes_to_parts)
            return F.flatten(
                F.transform(
                    unmerged, lambda parts: apply_bpe_merges(parts, offsets, slots)
                )
            )

        return F.transform(words, encode_word)

    return F.zip_with(offset_table, slot_table, encode_all)[0]


def dictionary_encode_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's dictionary index, and per-text word offsets."""
    words = [pa.array([], pa.large_string())]
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    for row_indices, batch_words in iter_word_batches(
        texts, SAFE_SPLIT_BOUNDARIES, BATCH_BYTES
    ):
        words.append(batch_words)
        offsets += np.searchsorted(row_indices, np.arange(len(offsets)))
    encoded = dictionary_encode_words(pa.concat_arrays(words))
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets


def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the documents and yield each batch's distinct words in a ``word`` column."""
    for batch in rebatch_documents(batches):
        yield pa.record_batch({"word": dictionary_encode_texts(batch["text"])[0]})


def find_common_words(docs: DataFrame) -> DataFrame:
    """Return a ``word`` column of up to ``MAX_COMMON_WORDS`` words that occur in the most batches.

    A sort with a limit would send that many words from every task to a single task. Instead, the
    cutoff comes from a histogram of frequency levels, only a few thousand counts for any corpus.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    step = F.floor(F.log2("count") * STEPS_PER_DOUBLING)
    level = step * LEVELS_PER_STEP + F.pmod(F.xxhash64("word"), LEVELS_PER_STEP)
    words_df = (
        docs.select("text")
        .mapInArrow(list_words, "word string")
        .filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
        .groupBy("word")
        .count()
        .filter(F.col("count") > 1)
        .select("word", level.alias("level"))
        .checkpoint()
    )
    remaining_capacity = MAX_COMMON_WORDS
    for level_value, n_words in sorted(
        words_df.groupBy("level").count().collect(), reverse=True
    ):
        remaining_capacity -= n_words
        if remaining_capacity < 0:
            return words_df.filter(F.col("level") > level_value).select("word")
    return words_df.select("word")


def encode_known_words(
    batches: Iterator[pa.RecordBatch], dictionary: pa.Table, splitter: Splitter
) -> Iterator[pa.RecordBatch]:
    """Look up each word's token ids in ``dictionary``, and pre-tokenize the misses for encoding.

    For each ``document``, ``words`` holds the distinct unknown words split into byte arrays, and
    ``numbers`` holds each miss's index into ``words``. ``known_ids`` holds the token ids before
    each miss and after the last one.
    """
    for batch in rebatch_documents(batches):
        words, word_indices, offsets = dictionary_encode_texts(batch["text"])
        dict_indices = pc.index_in(
            words, dictionary["word"], memory_pool=pa.system_memory_pool()
        )
        ids = dictionary["ids"].take(dict_indices).combine_chunks().take(word_indices)
        misses = np.flatnonzero(ids.is_null())
        miss_offsets = np.searchsorted(misses, offsets)
        row_indices = np.arange(len(offsets))
        span_offsets = ids.offsets.take(np.sort(np.append(offsets, misses)))
        known_spans = pa.ListArray.from_arrays(span_offsets, ids.values)

        miss_rows = np.repeat(row_indices[:-1], np.diff(miss_offsets))
        unknown_keys, unknown_indices = np.unique(
            miss_rows << 32 | word_indices[misses], return_inverse=True
        )
        unknown_offsets = np.searchsorted(unknown_keys >> 32, row_indices)
        unknown_indices = (unknown_indices - unknown_offsets[miss_rows]).astype(
            np.int32
        )
        unknown_words = splitter.split(words.take(unknown_keys & 0xFFFFFFFF))
        yield pa.record_batch(
            {
                "document": batch["document"],
                "known_ids": pa.ListArray.from_arrays(
                    miss_offsets + row_indices, known_spans
                ),
                "words": pa.ListArray.from_arrays(unknown_offsets, unknown_words),
                "numbers": pa.ListArray.from_arrays(miss_offsets, unknown_indices),
            }
        )


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], keep_text: bool = True
) -> DataFrame:
    """Add ``token_ids``: the encoding of each row's full ``text``, without special tokens.

    Only distinct words are encoded. Each task deduplicates words in batches of a few megabytes of
    text. Words that occur in the most batches are encoded once and broadcast, and the rest once per
    document, so texts are never shuffled. The letter, digit and whitespace classes follow the
    Unicode version of the installed tiktoken.

    Null and empty texts produce no ids, and long texts and words are not truncated. Merge ties go
    to the leftmost pair. Duplicate rows are each encoded, and empty input returns no rows. Other
    columns pass through, except that an existing ``token_ids`` is replaced. Spark cannot prune
    pass-through columns here, so set ``keep_text=False`` if only the ids are needed.
    """
    sc = docs.sparkSession.sparkContext
    word_ids = encode_words(F.col("words"), ranks)
    # Use a plain tuple, since Spark cannot broadcast an instance of a class defined in __main__.
    splitter_bc = sc.broadcast(tuple(Splitter.for_ranks(ranks)))
    split_udf = F.arrow_udf(
        lambda words: Splitter(*splitter_bc.value).split(words), SPLIT_WORD_TYPE
    )
    common_words_df = (
        find_common_words(docs)
        .repartition(sc.defaultParallelism)
        .withColumn("words", F.array(split_udf("word")))
        .select("word", word_ids[0].alias("ids"))
    )
    dictionary_bc = sc.broadcast(common_words_df.toArrow().combine_chunks())

    document = (
        F.struct("*") if keep_text else F.struct("*").withField("text", F.lit(""))
    )
    input_df = docs.drop("token_ids").select(document.alias("document"), "text")
    int_array_type = ArrayType(IntegerType())
    schema = (
        input_df.select("document")
        .schema.toNullable()
        .add("known_ids", ArrayType(int_array_type))
        .add("words", ArrayType(SPLIT_WORD_TYPE))
        .add("numbers", int_array_type)
    )

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_known_words(
            batches, dictionary_bc.value, Splitter(*splitter_bc.value)
        )

    def interleave_ids(unknown_word_ids: Column) -> Column:
        def append_unknown(known_ids: Column, word_index: Column) -> Column:
            return F.array(
                known_ids, F.coalesce(unknown_word_ids[word_index], F.array())
            )

        return F.zip_with("known_ids", "numbers", append_unknown)

    # Flatten outside the lambdas, where it uses codegen and avoids boxing every id.
    token_ids = F.flatten(F.flatten(F.transform(F.array(word_ids), interleave_ids)[0]))
    encoded_df = (
        input_df.mapInArrow(look_up_words, schema)
        .select("document", token_ids.alias("token_ids"))
        .select("document.*", "token_ids")
    )
    return encoded_df if keep_text else encoded_df.drop("text")


def decode_tokens(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode an array of token ids to bytes.

    A null array returns null, and an empty array returns empty bytes. A null or unknown id decodes
    to the replacement character U+FFFD.
    """
    tokens_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    vocab_json = json.dumps(
        [tokens_by_id.get(token_id) for token_id in range(max(tokens_by_id) + 1)]
    )
    # Casting between binary and string preserves the bytes, even if a token is a partial character.
    vocab = F.from_json(F.lit(vocab_json), "array<binary>").cast("array<string>")
    tokens = F.transform(token_ids, lambda token_id: F.get(vocab, token_id))
    return F.array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its ids and of its decoded bytes."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    token_ids = F.col("token_ids")
    ids_json = F.to_json(token_ids).cast("binary")
    return encode_texts(docs, ranks, keep_text=False).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.substring(ids_json, 2, F.length(ids_json) - 2), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_tokens(token_ids, ranks), 256).alias("decoded_sha256"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Encode texts or decode token ids.")
    parser.add_argument("job", choices=["encode", "decode"])
    parser.add_argument(
        "table", help="Parquet table with text to encode or token_ids to decode"
    )
    parser.add_argument("rank_file", help="vocabulary in tiktoken's format")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"BPE {args.job}").getOrCreate()
    input_df = spark.read.parquet(args.table)
    ranks = read_ranks(args.rank_file)
    if args.job == "encode":
        result_df = encode_texts(input_df, ranks, keep_text=False)
    else:
        text = F.make_valid_utf8(
            decode_tokens(F.col("token_ids"), ranks).cast("string")
        )
        result_df = input_df.withColumn("text", text).drop("token_ids")
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
