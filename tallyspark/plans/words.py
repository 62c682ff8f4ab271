"""Word counts and vocabulary statistics for document collections.

Text is tokenized on every space and line break. Empty tokens count as words, so an empty string
has one word and a null has none. Word lengths are measured in code points.

``corpus_report`` reads text files. The other jobs read a table in ``data_dir``: ``documents``
(text) or ``corpus_lines`` (doc_id, file_name, load_date, text), where ``doc_id`` is unique.

    python -m tallyspark.plans.words corpus_report TEXT_FILES OUTPUT --partitions 8
    python -m tallyspark.plans.words top_words DATA_DIR OUTPUT --k 50
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.parsing import WORD_SEPARATOR
from tallyspark.operators.count_sketch import (
    SeededHashes,
    build_sketch,
    add_sketch_coordinates,
)
from tallyspark.operators.skew import salted_join
from tallyspark.sources.text_files import read_documents


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id``, zero-based ``pos`` and ``word`` for every token."""
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    return documents.select(
        "doc_id", F.posexplode(F.split("text", WORD_SEPARATOR)).alias("pos", "word")
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Return term counts (``doc_id``, ``word``, ``n``) for batch or streaming documents.

    Each document is a single row, so its words can be sorted and run-length encoded without a
    shuffle. A word's count is the difference between the start index of its run and of the next.
    """
    words, starts = F.col("words"), F.col("starts")
    run_starts = F.filter(
        F.sequence(F.lit(0), F.size(words)),
        lambda index: ~F.get(words, index).eqNullSafe(F.get(words, index - 1)),
    )
    return (
        documents.filter(F.col("text").isNotNull())
        .select("doc_id", F.sort_array(F.split("text", WORD_SEPARATOR)).alias("words"))
        .withColumn("starts", run_starts)
        .select(
            "*", F.posexplode(F.slice(starts, 2, F.size(starts))).alias("run", "end")
        )
        .select(
            "doc_id",
            words[F.col("end") - 1].alias("word"),
            (F.col("end") - starts[F.col("run")]).cast("long").alias("n"),
        )
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count ``n`` for each ``doc_id`` and ``word``."""
    return count_terms(spark.read.parquet(f"{data_dir}/corpus_lines.parquet"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count ``n`` of each ``word`` in the ``documents`` table."""
    texts = spark.read.parquet(f"{data_dir}/documents.parquet").select("text")
    # Tokenizing costs far more than reading, and a few small files may have so few row groups
    # that most cores stay idle. Repartitioning is only worth the shuffle in that case.
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(texts.inputFiles()) < parallelism
        and texts.rdd.getNumPartitions() <= parallelism
    ):
        texts = texts.repartition(parallelism)
    return (
        texts.select(F.explode(F.split("text", WORD_SEPARATOR)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def word_count_salted(
    spark: SparkSession, data_dir: str, groups: int = 8, seed: int = 0
) -> DataFrame:
    """Return ``word`` and ``n`` using a two-stage salted aggregation of per-document counts."""
    if groups < 1:
        raise ValueError(f"groups must be at least 1, got {groups}")
    return (
        term_counts(spark, data_dir)
        .withColumn("salt", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "word"), groups))
        .groupBy("salt", "word")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def word_count_random_groups(
    spark: SparkSession, data_dir: str, groups: int = 8, seed: int = 0
) -> DataFrame:
    """Return ``word``, ``n`` and ``group_counts``, the word's partial count in each random group.

    All occurrences of a word within a document hash to the same group, so the partial counts show
    how evenly a hot key can be distributed.
    """
    if groups < 1:
        raise ValueError(f"groups must be at least 1, got {groups}")
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    group_sums = [
        F.sum(F.when(F.col("group") == group, F.col("n")).otherwise(0))
        for group in range(groups)
    ]
    return (
        documents.select(
            "doc_id", F.explode(F.split("text", WORD_SEPARATOR)).alias("word")
        )
        .groupBy(
            "word",
            F.pmod(F.xxhash64(F.lit(seed), "doc_id", "word"), groups).alias("group"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.array(*group_sums).alias("group_counts"))
    )


def word_count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``word`` and ``n`` by aggregating per document, then per partition, then globally.

    The middle step is Spark's partial aggregation, so each partition shuffles a word only once.
    """
    return term_counts(spark, data_dir).groupBy("word").agg(F.sum("n").alias("n"))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``file_name``, ``word``, its per-file count ``n`` and overall count ``n_total``."""
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    counts_by_file = (
        documents.select(
            "file_name", F.explode(F.split("text", WORD_SEPARATOR)).alias("word")
        )
        .groupBy("file_name", "word")
        .agg(F.count("*").alias("n"))
    )
    totals = counts_by_file.groupBy("word").agg(F.sum("n").alias("n_total"))
    # A word's total count is an upper bound on the rows for its join key, close enough for salting.
    key_sizes = totals.withColumnRenamed("n_total", "n_rows")
    return salted_join(counts_by_file, totals, ["word"], key_sizes, "inner").select(
        "file_name", "word", "n", "n_total"
    )


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words with ``place``, ``n`` and ``share`` of all occurrences.

    Ties are broken by ascending code point order, so the result never exceeds ``k`` rows.
    """
    counts = word_count(spark, data_dir)
    sort_order = [F.desc("n"), F.asc("word")]
    return (
        counts.orderBy(*sort_order)
        .limit(k)
        .select(
            "word", F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "n"
        )
        .withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())
    )


def word_sketch_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    depth: int = 9,
    width: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return the ``k`` most frequent words with exact ``n`` and count sketch estimate ``est_n``."""
    hashes = SeededHashes(depth, width, seed)
    counts = word_count(spark, data_dir).withColumnRenamed("word", "item")
    sketch = build_sketch(counts, hashes, weight=F.col("n"))
    return (
        add_sketch_coordinates(counts.orderBy(F.desc("n"), "item").limit(k), hashes)
        .join(sketch, ["sketch_row", "bucket"])
        .groupBy(F.col("item").alias("word"), "n")
        .agg(F.median(F.col("sign") * F.col("counter")).alias("est_n"))
    )


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_docs``, the number of documents, including those with empty or null text."""
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    return documents.agg(F.count("*").alias("n_docs"))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_words``, the exact number of distinct words in ``documents``."""
    return word_count(spark, data_dir).agg(F.count("*").alias("n_words"))


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``avg_word_len`` over distinct words in ``documents``, or null if there are none."""
    return word_count(spark, data_dir).agg(
        F.avg(F.length("word")).alias("avg_word_len")
    )


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count ``n_words`` and total count ``n_occurrences`` per ``word_len``."""
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    return (
        documents.select(F.explode(F.split("text", WORD_SEPARATOR)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .groupBy(F.length("word").alias("word_len"))
        .agg(F.count("*").alias("n_words"), F.sum("n").alias("n_occurrences"))
    )


def corpus_report(spark: SparkSession, path: str, partitions: int = 1) -> DataFrame:
    """Return ``n_docs``, ``n_words`` and ``avg_word_len`` for text files (one document per line).

    ``n_words`` is the vocabulary size. The mean is over distinct words, not weighted by frequency.
    """
    documents = read_documents(spark, path, partitions)
    # Every line has exactly one token at position 0, so documents can be counted in the same pass.
    return (
        documents.select(
            F.posexplode(F.split("text", WORD_SEPARATOR)).alias("pos", "word")
        )
        .groupBy("word")
        .agg(F.count_if(F.col("pos") == 0).alias("n_docs"))
        .agg(
            F.zeroifnull(F.sum("n_docs")).alias("n_docs"),
            F.count("word").alias("n_words"),
            F.avg(F.length("word")).alias("avg_word_len"),
        )
    )


def corpus_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_docs``, ``n_words`` and ``avg_word_len`` for every ``file_name``."""
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    # The outer explode emits one row with a null word for null text, so the document is counted.
    words = F.posexplode_outer(F.split("text", WORD_SEPARATOR)).alias("pos", "word")
    return (
        documents.select("file_name", words)
        .groupBy("file_name", "word")
        .agg(F.count_if(F.zeroifnull("pos") == 0).alias("n_docs"))
        .groupBy("file_name")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.count("word").alias("n_words"),
            F.avg(F.length("word")).alias("avg_word_len"),
        )
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative corpus statistics for each ``load_date``.

    ``n_docs`` and ``n_new_words`` are daily counts. ``n_words`` and ``avg_word_len`` describe the
    cumulative vocabulary up to and including that date.
    """
    documents = spark.read.parquet(f"{data_dir}/corpus_lines.parquet")
    new_words = (
        documents.select(
            "load_date", F.explode(F.split("text", WORD_SEPARATOR)).alias("word")
        )
        .groupBy("word")
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("n_new_words"),
            F.sum(F.length("word")).alias("new_length"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("load_date")
    n_words = F.sum("n_new_words").over(cumulative_window)
    return (
        documents.groupBy("load_date")
        .agg(F.count("*").alias("n_docs"))
        .join(new_words, "load_date", "left")
        .fillna(0)
        .select(
            "load_date",
            "n_docs",
            "n_new_words",
            n_words.alias("n_words"),
            F.try_divide(F.sum("new_length").over(cumulative_window), n_words).alias(
                "avg_word_len"
            ),
        )
    )


JOBS = (
    tokenize,
    term_counts,
    word_count,
    word_count_salted,
    word_count_random_groups,
    word_count_by_partition,
    word_count_by_file,
    top_words,
    word_sketch_top_k,
    document_count,
    distinct_word_count,
    average_word_length,
    word_length_histogram,
    corpus_report,
    corpus_report_by_file,
    vocabulary_growth,
)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Count words.", argument_default=argparse.SUPPRESS
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "input", help="folder of tables; for corpus_report, a text file or folder"
    )
    parser.add_argument("output", help="new folder for the result")
    for option in ("--partitions", "--groups", "--k", "--depth", "--width", "--seed"):
        parser.add_argument(option, type=int)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    input_path = options.pop("input")
    output_dir = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, input_path, **options).write.parquet(output_dir)
    spark.read.parquet(output_dir).show()


if __name__ == "__main__":
    main()
