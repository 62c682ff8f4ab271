"""Count tokens per document, and pack documents into fixed-length training sequences.

Both jobs take a tokenizer path: a Hugging Face tokenizers ``.json`` file or a SentencePiece
``.model`` file. The file is broadcast, so only the driver needs access to it.

    python -m tallyspark.llm.tokens count DOCUMENTS TOKENIZER OUTPUT
    python -m tallyspark.llm.tokens pack DOCUMENTS TOKENIZER OUTPUT --end-id 50256
"""

import argparse
import functools
import itertools
import json
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

BATCH_BYTES = 1 << 20
RUN_BYTES = 8 << 20
DOCUMENTS_PER_RANGE = 2048
MAX_RANGES = 50_000
KEYS_PER_RANGE = 8
WORDS_PER_TEXT = 100
TEXTS_PER_CALL = 20
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32

# Lookup table of byte pairs that form a word boundary: the second byte is a space or line feed,
# and the first is not the last byte of any UTF-8 whitespace character.
WORD_BOUNDARIES = np.zeros((256, 256), dtype=bool)
WORD_BOUNDARIES[:, list(b" \n")] = True
WORD_BOUNDARIES[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False

# A Unicode noncharacter, reserved for internal use.
SEPARATOR = "\ufdd0"
# Normalizers that process each word and its leading whitespace independently of other words.
LOCAL_NORMALIZERS = [
    *[{"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")],
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Pre-tokenizer configurations that always split at word boundaries.
WORD_PRE_TOKENIZERS = [
    *[{"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")],
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
# Sample text, split at word boundaries, used to detect tokenizers whose output depends on context
# across those boundaries.
PROBE_WORDS = [
    "It's",
    " the",
    "  end.",
    "\n\nOf",
    " the",
    " 12345",
    " \n lines!",
    "\nNew",
    " York",
]
# Matches a SentencePiece token that crosses a word boundary. U+2581 is its space marker.
CROSS_WORD_PATTERN = re.compile(r"[^\u2581\s][\u2581\n]")
# The protobuf message "normalizer_spec { add_dummy_prefix: false }". Appended to a SentencePiece
# model, it overrides only that setting.
NO_PREFIX = b"\x1a\x02\x18\x00"
SENTENCE_ENDS = (".", "!", "?", "\n", "。", "！", "？")


def iter_word_batches(
    texts: pa.Array, is_boundary: np.ndarray, batch_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split ``texts`` into words and yield (row indices, words) batches of about ``batch_bytes``.

    Each word includes its leading whitespace and is a zero-copy view of the array's buffer.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, text_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    start, stop = offsets[0], offsets[-1]
    for low in range(start, stop, batch_bytes):
        high = min(low + batch_bytes, stop)
        chars = np.frombuffer(text_buffer, np.uint8)[low : min(high + 1, stop)].astype(
            np.uint16
        )
        is_word_end = np.append(is_boundary.ravel()[chars[:-1] << 8 | chars[1:]], False)
        is_word_end[offsets[(offsets > low) & (offsets <= high)] - low - 1] = True
        bounds = np.append(start, low + 1 + np.flatnonzero(is_word_end))
        if n_words := len(bounds) - 1:
            words = pa.LargeStringArray.from_buffers(
                n_words, pa.py_buffer(bounds), text_buffer
            )
            yield np.searchsorted(offsets, bounds[:-1], side="right") - 1, words
            start = bounds[-1]


def dictionary_encode_words(words: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode words in the system pool, so batches reuse memory without page faults."""
    return pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())


def respects_word_boundaries(config: dict) -> bool:
    """Return whether every step of a ``.json`` tokenizer is known not to cross word boundaries."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        step = config[section] or {steps_key: []}
        return step.get(steps_key, [step])

    splitters = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in LOCAL_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and any(known.items() <= splitters[0].items() for known in WORD_PRE_TOKENIZERS)
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in splitters[1:]
        )
        and not any(
            t["rstrip"] or re.search(r"\S\s", t["content"])
            for t in config["added_tokens"]
        )
        and not any(t["single_word"] for t in config["added_tokens"])
    )


class Encoder:
    """Tokenizer wrapper that encodes Arrow string arrays in batches of similar byte size.

    If the tokenizer allows it, texts are split between each word and the following space or line
    feed. A long text can then span multiple batches, and each distinct word is encoded at most once
    per batch, or read from the per-process cache.
    """

    def __init__(self, model: bytes, is_sentencepiece: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = model
        self.is_sentencepiece = is_sentencepiece
        if is_sentencepiece:
            self.n_ids = self.tokenizer.vocab_size()
            # Most models prepend a space to their input. Add it once per text, not once per word.
            self.separating = SentencePieceProcessor(
                model_proto=model + NO_PREFIX, num_threads=1
            )
            self.prefix = (
                "" if self.tokenizer.encode("a") == self.separating.encode("a") else " "
            )
            pieces = self.tokenizer.id_to_piece(list(range(self.n_ids)))
            spans_words = any(map(CROSS_WORD_PATTERN.search, pieces))
            (expected_ids,) = self.encode_batch(self.tokenizer, ["".join(PROBE_WORDS)])
        else:
            self.separating = self.load()
            self.n_ids = self.separating.get_vocab_size()
            spans_words = not respects_word_boundaries(
                json.loads(self.separating.to_str())
            )
            (expected_ids,) = self.encode_batch(self.separating, ["".join(PROBE_WORDS)])
            self.separating.add_special_tokens([SEPARATOR])
            self.prefix = ""
        self.cache: dict[str, bytes] = {}
        parts = self.encode_batch(
            self.separating, [self.prefix + PROBE_WORDS[0], *PROBE_WORDS[1:]]
        )
        self.can_cut = not spans_words and expected_ids == list(itertools.chain(*parts))

    def load(self) -> Tokenizer | SentencePieceProcessor:
        """Return a new tokenizer instance with truncation and padding disabled."""
        if self.is_sentencepiece:
            return SentencePieceProcessor(model_proto=self.model, num_threads=1)
        tokenizer = Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def tokenizer(self) -> Tokenizer | SentencePieceProcessor:
        """The unmodified tokenizer, loaded lazily as few texts need this second vocabulary copy."""
        return self.load()

    @functools.cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that end a sentence or line."""
        decoder = self.tokenizer if self.is_sentencepiece else self.separating
        tokens = (decoder.decode([token_id]) for token_id in range(self.n_ids))
        return np.array([token.endswith(SENTENCE_ENDS) for token in tokens])

    def encode_batch(
        self, tokenizer: Tokenizer | SentencePieceProcessor, texts: list[str]
    ) -> Iterator[list[int]]:
        """Yield the token ids of each text, without adding special tokens."""
        for offset in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[offset : offset + TEXTS_PER_CALL]
            if self.is_sentencepiece:
                yield from tokenizer.encode(batch)
            else:
                encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                yield from (encoding.ids for encoding in encodings)

    def encode_separately(self, words: list[str]) -> list[bytes]:
        """Encode each word independently and return its packed token ids.

        In the tokenizers library, per-text overhead exceeds the cost of encoding a word, so words
        are concatenated with a special separator token that prevents merges between them.
        """
        if self.can_cut and self.is_sentencepiece:
            return [
                np.array(ids, TOKEN_ID_DTYPE).tobytes()
                for ids in self.separating.encode(words)
            ]
        if not self.can_cut or SEPARATOR in "".join(words):
            id_lists = self.encode_batch(self.tokenizer, words)
            return [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in id_lists]
        texts = [
            SEPARATOR.join(words[offset : offset + WORDS_PER_TEXT]) + SEPARATOR
            for offset in range(0, len(words), WORDS_PER_TEXT)
        ]
        id_lists = self.encode_batch(self.separating, texts)
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
        ends = (
            np.flatnonzero(ids == self.separating.token_to_id(SEPARATOR))
            * TOKEN_ID_DTYPE.itemsize
        )
        packed = ids.tobytes()
        starts = np.append(0, ends + TOKEN_ID_DTYPE.itemsize)
        return [packed[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, using the cache where possible."""
        dict_array = dictionary_encode_words(words)
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self.cache.get, distinct_words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        new_words = [distinct_words[index] for index in cache_misses]
        for index, word, ids in zip(
            cache_misses, new_words, self.encode_separately(new_words)
        ):
            encoded[index] = ids
            if (
                len(self.cache) < MAX_CACHED_WORDS
                and len(word) <= MAX_CACHED_WORD_LENGTH
            ):
                self.cache[word] = ids
        return pa.array(encoded, pa.large_binary()).take(dict_array.indices)

    def encode_in_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield each word's row index and packed token ids, in batches of about ``BATCH_BYTES``."""
        if self.can_cut and self.prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        for rows, words in iter_word_batches(
            texts, WORD_BOUNDARIES & self.can_cut, BATCH_BYTES
        ):
            yield rows, self.encode_words(words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count, holding only one batch of ids in memory at a time."""
        counts = np.zeros(len(texts), dtype=np.int64)
        for rows, encoded in self.encode_in_batches(texts):
            np.add.at(counts, rows, pc.binary_length(encoded).to_numpy())
        return counts // TOKEN_ID_DTYPE.itemsize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's token count."""
        counts = np.zeros(len(texts), dtype=np.int64)
        ids = [np.zeros(0, TOKEN_ID_DTYPE)]
        for rows, encoded in self.encode_in_batches(texts):
            lengths = pc.binary_length(encoded).to_numpy() // TOKEN_ID_DTYPE.itemsize
            np.add.at(counts, rows, lengths)
            ids.append(
                np.frombuffer(encoded.buffers()[2], TOKEN_ID_DTYPE, lengths.sum())
            )
        return np.concatenate(ids, dtype=TOKEN_ID_DTYPE), counts


# Use a plain dict because Spark cannot ship lru_cache functions defined in a script to its tasks.
ENCODER_CACHE: dict[bytes, Encoder] = {}


def load_encoder(model: bytes, is_sentencepiece: bool) -> Encoder:
    """Return this Python worker's encoder, reusing it and its word cache across tasks."""
    if model not in ENCODER_CACHE:
        ENCODER_CACHE.clear()
        ENCODER_CACHE[model] = Encoder(model, is_sentencepiece)
    return ENCODER_CACHE[model]


def release_freed_memory() -> None:
    """Release unused Arrow pool memory to the OS, since Spark reuses workers across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each row's ``text``.

    No BOS or EOS tokens are added, and nothing is truncated or padded. Special token strings within
    a text follow the tokenizer's default handling. Only the counts are returned to the JVM, and no
    shuffle is required.

    Null and empty texts have 0 tokens, and long texts are counted in full. Duplicate rows are
    counted separately, and empty input returns no rows. Other columns are preserved; an existing
    ``n_tokens`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    is_sentencepiece = tokenizer_path.endswith(".model")

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            load_encoder(broadcast_model.value, is_sentencepiece).count(texts)
        )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``SEQUENCE_LENGTH``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        "text",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )
    return count_tokens(docs, f"{tokenizer_dir}/word_bpe_49k.json").select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def find_candidate_splits(
    doc_ends: np.ndarray,
    sentence_ends: np.ndarray,
    length: int,
    truncation_penalty: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions, ascending from 0, and the penalty of each.

    A split between documents has no penalty, and one between sentences costs
    ``truncation_penalty``. Only sentences longer than ``length`` may be split mid-sentence, at
    regular intervals and for four times that penalty.
    """
    is_boundary = np.zeros(doc_ends[-1] + 1, dtype=bool)
    is_boundary[np.concatenate([[0], doc_ends, sentence_ends])] = True
    boundaries = np.flatnonzero(is_boundary)
    is_candidate = is_boundary.copy()
    for index in np.flatnonzero(np.diff(boundaries) > length):
        is_candidate[
            boundaries[index] : boundaries[index + 1] : max(length // 128, 1)
        ] = True

    positions = np.flatnonzero(is_candidate)
    penalties = np.where(
        is_boundary[positions], truncation_penalty, 4 * truncation_penalty
    )
    penalties[np.searchsorted(positions, doc_ends)] = 0
    return positions, penalties


def select_min_cost_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the splits that minimize padding plus penalties, including both endpoints.

    The cost of ending a sequence at ``end`` is the minimum ``cost[start] + length - (end - start)``
    over starts within ``length`` tokens, plus the penalty of ``end``. Only ``cost[start] + start``
    depends on the start, so a monotonic queue on that value keeps the best start at its front.
    """
    best_start = {}
    queue = deque([(positions[0], positions[0])])
    for end, penalty in zip(positions[1:], penalties[1:]):
        while end - queue[0][0] > length:
            queue.popleft()
        best_start[end], adjusted_cost = queue[0]
        adjusted_cost += length + penalty
        while queue and queue[-1][1] >= adjusted_cost:
            queue.pop()
        queue.append((end, adjusted_cost))

    splits = [positions[-1]]
    while splits[-1] in best_start:
        splits.append(best_start[splits[-1]])
    return splits[::-1]


def rebatch_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch documents in order, flushing each batch once it reaches or exceeds ``RUN_BYTES``."""
    buffer, remaining_bytes = [], RUN_BYTES
    for batch in batches:
        # Add a per-row overhead so that batches of empty texts are also bounded.
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 32
        )
        while len(sizes):
            n_rows = np.searchsorted(np.cumsum(sizes), remaining_bytes) + 1
            buffer.append(batch[:n_rows])
            remaining_bytes -= sizes[:n_rows].sum()
            batch, sizes = batch[n_rows:], sizes[n_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], RUN_BYTES
    if buffer:
        yield pa.concat_batches(buffer)


def assign_range_ids(docs: DataFrame, key: Column) -> tuple[Column, int]:
    """Return a range partition id column for ``key`` (an array of longs) and the number of ranges.

    Spark's range partitioner uses random sampling. Here the boundaries are sampled by key hash, so
    they depend only on the data. About ``KEYS_PER_RANGE`` keys are sampled per range to balance
    range sizes, and ``MAX_RANGES`` bounds how many are collected to the driver.
    """
    n_per_range = max(DOCUMENTS_PER_RANGE, docs.count() // MAX_RANGES)
    is_sampled = F.pmod(F.xxhash64(key), max(n_per_range // KEYS_PER_RANGE, 1)) == 0
    sampled_keys = sorted(
        row[0] for row in docs.filter(is_sampled).select(key).distinct().collect()
    )
    starts = sampled_keys[KEYS_PER_RANGE - 1 :: KEYS_PER_RANGE]
    boundaries = F.from_json(F.lit(json.dumps(starts)), "array<array<long>>")
    steps = F.lit([2**bit for bit in reversed(range(len(starts).bit_length() + 1))])

    def advance_binary_search(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(boundaries, index + step - 1) <= key, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance_binary_search), len(starts) + 1


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    truncation_penalty: int = 16,
) -> DataFrame:
    """Pack documents, ordered by ``doc_id``, into sequences of at most ``length`` tokens.

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``. The result has
    one row per document piece: ``doc_id``, ``doc_tokens``, the piece's ``start`` in the document,
    its ``length``, its ``sequence_id``, its ``offset`` in that sequence, and ``token_ids`` as
    little-endian unsigned 32-bit integers. Sorting pieces by sequence and offset reconstructs the
    documents in order. Sequence ids are increasing but not consecutive.

    ``truncation_penalty`` is the cost of splitting a document, measured in padding tokens. Splits
    are optimal within each batch of up to roughly ``RUN_BYTES`` of text (about a thousand
    sequences), where only the last sequence may be underfilled. Batches depend only on the data, so
    the result is deterministic regardless of input partitioning or task retries.

    A null or empty text is encoded as just ``end_id``, and a long text spans multiple sequences.
    Rows with the same id are separate documents, and null ids sort last. Other columns are ignored,
    and empty input returns no rows.
    """
    if length < 1 or truncation_penalty < 0:
        raise ValueError(
            "length must be positive and truncation_penalty must not be negative"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    is_sentencepiece = tokenizer_path.endswith(".model")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        n_sequences = 0
        for batch in rebatch_documents(batches):
            encoder = load_encoder(broadcast_model.value, is_sentencepiece)
            text_ids, counts = encoder.encode(batch["text"])
            ids = np.insert(text_ids, np.cumsum(counts), end_id)
            doc_ends = np.cumsum(counts + 1)
            doc_starts = doc_ends - counts - 1

            # Keep the EOS token with its document's last sentence.
            is_sentence_end = np.insert(
                encoder.ends_sentence[text_ids], np.cumsum(counts), False
            )
            is_sentence_end[doc_ends[counts > 0] - 2] = False
            positions, penalties = find_candidate_splits(
                doc_ends,
                np.flatnonzero(is_sentence_end) + 1,
                length,
                truncation_penalty,
            )
            splits = np.array(
                select_min_cost_splits(positions.tolist(), penalties.tolist(), length)
            )

            bounds = np.union1d(splits, doc_ends)
            starts = bounds[:-1]
            doc_indices = np.searchsorted(doc_ends, starts, side="right")
            seq_indices = np.searchsorted(splits, starts, side="right") - 1
            buffers = [
                None,
                pa.py_buffer(bounds * TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            token_ids = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "doc_tokens": counts[doc_indices] + 1,
                    "start": starts - doc_starts[doc_indices],
                    "length": np.diff(bounds),
                    "sequence_id": (batch["id_range"][0].as_py() << 32)
                    + n_sequences
                    + seq_indices,
                    "offset": starts - splits[seq_indices],
                    "token_ids": token_ids.cast(pa.binary()),
                }
            )
            n_sequences += len(splits) - 1
        release_freed_memory()

    # The text hash spreads duplicate ids across tasks and acts as a sort tiebreaker.
    doc_id = F.col("doc_id")
    key = F.array(
        doc_id.isNull().cast("long"), F.zeroifnull(doc_id), F.xxhash64("text")
    )
    rows = docs.select(doc_id.cast("long"), "text")
    range_id, n_ranges = assign_range_ids(rows, key)
    return (
        rows.select("*", key.alias("key"), range_id.alias("id_range"))
        .repartitionById(n_ranges, "id_range")
        .sortWithinPartitions("key")
        .drop("key")
        .mapInArrow(
            pack_partition,
            "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long,"
            " token_ids binary",
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position after packing, with a checksum of its token ids."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_sequences(docs, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=1).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Count tokens or pack training sequences."
    )
    parser.add_argument("job", choices=["count", "pack"])
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument("tokenizer", help="a .json or .model file")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--end-id", type=int, default=1, help="id that follows each document"
    )
    parser.add_argument(
        "--length", type=int, default=SEQUENCE_LENGTH, help="tokens per sequence"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"{args.job} tokens").getOrCreate()
    docs = spark.read.parquet(args.documents)
    if args.job == "count":
        result = count_tokens(docs, args.tokenizer).drop("text")
    else:
        result = pack_sequences(docs, args.tokenizer, args.end_id, args.length)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
