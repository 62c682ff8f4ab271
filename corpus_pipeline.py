"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation and returns an empty DataFrame for empty input.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.near_duplicates import group_similar_texts
from tallyspark.llm.pii import redact_personal_data
from tallyspark.llm.quality import add_text_statistics, flag_outliers
from tallyspark.llm.substrings import remove_repeated_passages
from tallyspark.llm.tokens import pack_sequences
from tallyspark.workspace import new_work_dir_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source.

    A null language or source is a regular grouping key. Duplicate rows are all kept or all dropped.
    """
    # Nest pass-through columns in a struct so the operators' output columns cannot overwrite them.
    input_df = docs.select(
        "text", "lang", "source", F.struct("*").dropFields("text").alias("rest")
    )
    filtered_df = flag_outliers(add_text_statistics(input_df)).filter(F.col("kept"))
    return filtered_df.select("text", "rest.*").to(docs.schema.toNullable())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    A row with a null id is kept only if its group has no non-null id. Identical rows are reduced to
    one. Null texts and texts without words are never treated as duplicates.
    """
    input_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("copy") == 0)
    deduplicated_df = group_similar_texts(
        input_df, shingle_words=5, threshold=0.8
    ).filter(is_first)
    return deduplicated_df.select("text", "rest.*").to(docs.schema.toNullable())


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, and drop documents that become empty.

    Null and empty texts pass through unchanged. Among duplicate rows, the first keeps its passages.
    """
    input_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    return (
        remove_repeated_passages(input_df, window=20)
        .filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
        .select("text", "rest.*")
        .withColumn("n_chars", F.length("text"))
        .to(docs.schema.toNullable())
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. Keeps all rows, including duplicates, and preserves nulls."""
    input_df = docs.select("text", F.struct("*").dropFields("text").alias("rest"))
    return (
        redact_personal_data(input_df)
        .select("text", "rest.*")
        .withColumn("n_chars", F.length("text"))
        .to(docs.schema.toNullable())
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return the segments with checksums.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Rows
    with equal ids are separate documents, null ids sort last, and other columns are ignored.
    """
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack_sequences(docs, tokenizer, end_id=1).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``, and return the packed segments.

    Each stage's result is written to ``output_dir/<stage>`` (in the shared work directory by
    default) and read back, so losing an executor recomputes at most the current stage.
    """
    output_dir = output_dir or new_work_dir_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args(argv)
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data_dir,
        args.output,
    )


if __name__ == "__main__":
    main()
