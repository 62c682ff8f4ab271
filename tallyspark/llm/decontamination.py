"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each passage of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. A
document window that meets the containment threshold must contain one of the first few shingles (the
prefix); for exact matching, the prefix is just the rarest shingle. Only prefix shingles are joined
to the document shingles. Length and position filters prune the candidate windows, and the remaining
candidates are verified by comparing their words.
See Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning"
(2006), and Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).

Only native Spark expressions are used. If the prefix index is small enough to broadcast, documents
are searched without a shuffle. Otherwise, a fixed-size Bloom filter prunes the shingles before the
shuffle, and each shuffled shingle carries only its surrounding words.

    python -m tallyspark.llm.decontamination DOCUMENTS BENCHMARK OUTPUT --containment 0.8
"""

import argparse
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.skew import salted_join
from tallyspark.workspace import ensure_checkpoint_dir

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_ROW = 96

# Maximum number of 64-bit cells in the Bloom filter. Each token sets three bits in one cell.
FILTER_CELLS = 2**20

# Matches depend only on the text. The document ID just spreads duplicate texts across tasks.
ROW_KEY = ("text_hash", "row_hash")
ADDED_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters. Null text yields an empty array."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD_PATTERN), 0)


def row_key(documents: DataFrame) -> list[Column]:
    return [
        F.xxhash64(documents["text"]),
        F.xxhash64(documents["doc_id"], documents["text"]),
    ]


def word_ngrams(words: Column, size: Column) -> Column:
    """Return the word n-grams of length ``size`` as strings. Requires at least ``size`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, size), " ")
    )


def checkpoint_and_check_broadcast(
    df: DataFrame, row_bytes: Column
) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``df`` and whether its observed size fits the broadcast limit."""
    metrics = Observation()
    total = F.zeroifnull(F.sum(row_bytes + BYTES_PER_ROW)).alias("bytes")
    return (
        df.observe(metrics, total).checkpoint(),
        metrics.get["bytes"] <= MAX_BROADCAST_BYTES,
    )


def document_shingles(documents: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the hashed ``token`` and ``position`` of every shingle of the given ``sizes``."""
    size = F.col("shingle_size")
    n_words = F.size("words")
    positions = F.when(n_words >= size, F.sequence(F.lit(0), n_words - size))
    return (
        documents.select(*row_key(documents), split_words(documents["text"]))
        .toDF(*ROW_KEY, "words")
        .withColumn("shingle_size", F.explode(F.lit(list(sizes)).cast("array<int>")))
        .withColumn("position", F.explode(positions))
        .withColumn("token", F.xxhash64(F.slice("words", F.col("position") + 1, size)))
    )


def prefilter_by_tokens(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``tokens`` without shuffling ``df``. False positives may remain."""
    cell = F.pmod("token", FILTER_CELLS).alias("cell")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(token >> {n} & 63))" for n in (32, 40, 48))
    )
    bloom_filter = tokens.groupBy(cell).agg(F.bit_or(mask).alias("cell_bits"))
    return (
        df.select("*", cell)
        .join(F.broadcast(bloom_filter), "cell")
        .filter(F.col("cell_bits").bitwiseAND(mask) == mask)
        .drop("cell", "cell_bits")
    )


def build_prefix_index(
    passages: DataFrame, documents: DataFrame, shingle_words: int, containment: Fraction
) -> tuple[DataFrame, list[int]]:
    """Return the prefix index for the distinct ``passages`` and the shingle sizes they use.

    Each row holds a ``token``, its corpus frequency (``n_rows``), its ``offset`` in the passage,
    the passage ``size`` in words, and the minimum shingle overlap for a match (``needed``).
    """
    size = F.size("words")
    n_shingles = F.size("distinct").cast("decimal(10, 0)")
    min_overlap = F.ceil(n_shingles * containment.numerator / containment.denominator)
    shingles = (
        passages.withColumn("words", F.split("passage", " "))
        .withColumn("shingle_size", F.least(size, F.lit(shingle_words)))
        .withColumn("shingles", word_ngrams(F.col("words"), F.col("shingle_size")))
        .withColumn("distinct", F.array_distinct("shingles"))
        .withColumn("shingle", F.explode("distinct"))
        .select(
            "passage",
            size.alias("size"),
            "shingle_size",
            min_overlap.cast("int").alias("needed"),
            F.xxhash64(F.split("shingle", " ")).alias("token"),
            (F.array_position("shingles", F.col("shingle")) - 1)
            .cast("int")
            .alias("offset"),
        )
        .checkpoint()
    )
    sizes = [
        row.shingle_size for row in shingles.select("shingle_size").distinct().collect()
    ]

    # With map-side aggregation, a frequent shingle shuffles only one row per task.
    corpus_counts = (
        prefilter_by_tokens(document_shingles(documents, sizes), shingles)
        .groupBy("token")
        .agg(F.count("*").alias("n_rows"))
    )
    passage_counts = shingles.groupBy("token").agg(F.count("*").alias("n_rows"))
    by_frequency = F.sort_array(F.collect_list(F.struct("n_rows", "token", "offset")))
    prefixes = (
        salted_join(shingles, corpus_counts, ["token"], passage_counts, "left")
        .fillna(0, ["n_rows"])
        .groupBy("passage", "size", "needed")
        .agg(by_frequency.alias("order"))
        .select(
            "*", F.inline(F.slice("order", 1, F.size("order") - F.col("needed") + 1))
        )
        .filter(F.col("n_rows") > 0)
        .drop("order")
    )
    return prefixes, sizes


def match_passages(
    documents: DataFrame,
    passages: DataFrame,
    window: int,
    shingle_words: int,
    share: Fraction,
) -> DataFrame:
    """Return the row key, ``start`` and ``end`` of every window that matches a ``passage``."""
    prefixes, sizes = build_prefix_index(passages, documents, shingle_words, share)
    prefixes, can_broadcast = checkpoint_and_check_broadcast(
        prefixes, F.octet_length("passage")
    )

    position = F.col("position")
    size = F.col("size")
    n_words = F.col("n_words")
    context_start = F.greatest(position - window, F.lit(0))
    probes = document_shingles(documents, sizes)
    if not can_broadcast:
        probes = prefilter_by_tokens(probes, prefixes)
    probes = probes.select(
        *ROW_KEY,
        "token",
        "position",
        "shingle_size",
        F.size("words").alias("n_words"),
        F.slice("words", context_start + 1, 2 * window).alias("around"),
    )
    if can_broadcast:
        candidates = probes.join(F.broadcast(prefixes), "token")
    else:
        salt_by = [*ROW_KEY, "position"]
        candidates = salted_join(
            probes, prefixes, ["token"], prefixes, "inner", salt_by=salt_by
        )

    # The document must have enough shingles, and the window must contain the probe shingle and lie
    # within the document. An exact match also requires the same shingle offset as in the passage.
    shingle_size = F.col("shingle_size")
    start = F.col("start")
    is_long_enough = n_words - shingle_size + 1 >= F.col("needed")
    min_start = F.greatest(position + shingle_size - size, F.lit(0))
    max_start = F.least(position, F.greatest(n_words - size, F.lit(0)))
    words = F.slice("around", start - context_start + 1, size)
    if share == 1:
        min_start = F.greatest(min_start, position - F.col("offset"))
        max_start = F.least(max_start, position - F.col("offset"))
        is_match = F.array_join(words, " ") == F.col("passage")
    else:
        passage_shingles = word_ngrams(
            F.split("passage", " "), F.least(size, F.lit(shingle_words))
        )
        overlap = F.array_intersect(passage_shingles, word_ngrams(words, shingle_size))
        is_match = F.size(overlap) >= F.col("needed")
    starts = F.when(
        is_long_enough & (min_start <= max_start), F.sequence(min_start, max_start)
    )
    return (
        candidates.withColumn("start", F.explode(starts))
        .filter(is_match)
        .select(*ROW_KEY, "passage", start, F.least(start + size, n_words).alias("end"))
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Annotate ``documents`` (doc_id, text) with their overlap with ``benchmark`` (item_id, text).

    A passage is ``window`` consecutive words of an item, or the whole item if shorter. It is
    compared with each document window of the same length, or the whole document if shorter. A
    ``containment`` of 1 requires an exact word-for-word match. Lower thresholds also detect near
    duplicates: the window must contain that fraction of the passage's distinct shingles, in any
    order. There are no false negatives, and matches are verified on words rather than hashes.
    ASCII case and punctuation are ignored.

    Returns one row per input row, adding ``n_words``; ``n_hit``, the number of words covered by
    matching windows; ``hit_spans``, their contiguous word ranges (zero-based, ``end`` exclusive);
    the sorted ``item_ids`` that matched; and ``contaminated``.

    Null and empty texts have no words and never match. Long texts are not truncated.
    IDs may be null or duplicated: each document is matched on its own text, rows sharing an
    ``item_id`` form one item, and a null ``item_id`` produces hits but is omitted from
    ``item_ids``. Shingle frequency ties are broken by hash, which does not affect results. An empty
    benchmark flags no documents, and an empty ``documents`` DataFrame yields no rows. Other columns
    pass through unless their names collide with an added column.
    """
    if min(window, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle_words must be at least 1, and containment in (0, 1]"
        )
    ensure_checkpoint_dir(documents.sparkSession)
    threshold = Fraction(containment).limit_denominator(10_000)
    n_words = F.size("words")
    passages = F.when(
        n_words > 0, word_ngrams(F.col("words"), F.least(n_words, F.lit(window)))
    )
    items, can_broadcast_items = checkpoint_and_check_broadcast(
        benchmark.select("item_id", split_words(F.col("text")).alias("words"))
        .select("item_id", F.explode(passages).alias("passage"))
        .distinct(),
        F.octet_length("passage")
        + F.zeroifnull(F.octet_length(F.col("item_id").cast("string"))),
    )
    distinct_passages = items.select("passage").distinct()
    matches = match_passages(
        documents, distinct_passages, window, shingle_words, threshold
    )
    matches = matches.distinct().checkpoint()

    item_matches = matches.select(*ROW_KEY, "passage").distinct()
    if can_broadcast_items:
        item_matches = item_matches.join(F.broadcast(items), "passage")
    else:
        match_counts = matches.groupBy("passage").agg(F.count("*").alias("n_rows"))
        item_matches = salted_join(
            item_matches, items, ["passage"], match_counts, "inner"
        )
    # Each group is one text, so the collected sets are bounded by its word count and the number of
    # benchmark IDs.
    hit = F.col("hit")
    starts = F.filter(hit, lambda pos, i: ~(F.get(hit, i - 1) + 1).eqNullSafe(pos))
    ends = F.filter(hit, lambda pos, i: ~(F.get(hit, i + 1) - 1).eqNullSafe(pos))
    spans = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
    hits = (
        matches.select(
            *ROW_KEY, F.explode(F.sequence("start", F.col("end") - 1)).alias("word")
        )
        .unionByName(item_matches.drop("passage"), allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select(
            *ROW_KEY, F.size(hit).alias("n_hit"), spans.alias("hit_spans"), "item_ids"
        )
    )
    row_bytes = F.octet_length(F.to_json(F.struct("hit_spans", "item_ids")))
    hits, can_broadcast_hits = checkpoint_and_check_broadcast(hits, row_bytes)

    # Both sides of the shuffle join read directly from their exchanges, so adaptive query execution
    # can split partitions skewed by heavily duplicated rows.
    with_word_counts = documents.drop(*ADDED_COLUMNS).withColumn(
        "n_words",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long"),
    )
    join_condition = [
        key == hits[name] for key, name in zip(row_key(with_word_counts), ROW_KEY)
    ]
    return (
        with_word_counts.join(
            F.broadcast(hits) if can_broadcast_hits else hits, join_condition, "left"
        )
        .drop(*[hits[name] for name in ROW_KEY])
        .withColumns(
            {
                "n_hit": F.zeroifnull("n_hit").cast("long"),
                "hit_spans": F.coalesce("hit_spans", F.array()),
                "item_ids": F.coalesce("item_ids", F.array()),
                "contaminated": F.col("n_hit").isNotNull(),
            }
        )
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact overlap with the benchmark, using 10-word windows.

    ``n_items`` counts the items that matched, and ``items_sha256`` is the digest of their IDs,
    sorted as strings and joined by commas.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    sorted_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return flag_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Find benchmark passages in documents."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument("benchmark", help="Parquet table with item_id and text")
    parser.add_argument(
        "output", help="new folder for the documents, partitioned by contaminated"
    )
    parser.add_argument("--window", type=int, default=10)
    parser.add_argument("--containment", type=float, default=1.0)
    parser.add_argument("--shingle-words", type=int, default=3)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("decontamination").getOrCreate()
    documents = spark.read.parquet(args.documents)
    benchmark = spark.read.parquet(args.benchmark)
    flagged = flag_contamination(
        documents, benchmark, args.window, args.containment, args.shingle_words
    )
    flagged.write.partitionBy("contaminated").parquet(args.output)


if __name__ == "__main__":
    main()
