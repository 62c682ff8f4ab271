"""Load documents and edge lists from text files, and audit edge files before they are used.

python -m tallyspark.sources.text_files read_documents INPUT OUTPUT
python -m tallyspark.sources.text_files read_edges INPUT OUTPUT [--strict]
python -m tallyspark.sources.text_files edge_file_audit DATA_DIR OUTPUT
"""

import argparse
import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parsing import parse_edge

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each non-null ``text``, terminated by LF, to a new directory of UTF-8 files."""
    text = F.col("text")
    # Readers strip a file's leading byte order mark (BOM), so prepend another if the first row
    # starts with one. The low 33 bits of the ID hold the row index within the partition.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    escaped_text = F.when(
        is_first_row & text.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), text),
    ).otherwise(text)
    documents.filter(text.isNotNull()).select(escaped_text).write.text(path)


def read_documents(spark: SparkSession, path: str, partitions: int = 1) -> DataFrame:
    """Read a file or directory as one ``text`` row per line, in at least ``partitions`` partitions.

    LF, CR and CRLF are all line terminators. Empty and duplicate lines are kept as documents.
    Spark raises an error if the path does not exist.
    """
    if not isinstance(partitions, int) or partitions < 1:
        raise ValueError(f"partitions must be a positive integer, got {partitions!r}")
    documents = spark.read.schema("text string").text(path)
    if partitions > 1 and documents.rdd.getNumPartitions() < partitions:
        documents = documents.repartition(partitions)
    return documents


def read_edges(
    spark: SparkSession,
    path: str,
    output_dir: str,
    strict: bool = False,
    partitions: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Load headerless ``u,v`` files into a typed table and quarantine malformed lines.

    Each file is a dataset named after the file; put multi-file datasets in a ``dataset=NAME``
    directory. Writes the ``lines`` table under ``output_dir`` in one pass, partitioned by
    ``status`` and ``dataset``. Returns the valid edges (dataset, u, v), preserving direction,
    duplicates and self-loops, and the rejected lines (dataset, line). In strict mode, a malformed
    line fails the load before anything is written. ``partitions`` sets the minimum partition count
    for parsing, which helps with non-splittable formats such as gzip.
    """
    if not isinstance(partitions, int) or partitions < 1:
        raise ValueError(f"partitions must be a positive integer, got {partitions!r}")
    lines = spark.read.schema("line string").text(path)
    if "dataset" in lines.columns:
        # Declare the partition column's type, or Spark would infer a name like 007 as a number.
        lines = spark.read.schema("line string, dataset string").text(path)
    else:
        # Spark percent-encodes file names but not plus signs, so escape those before decoding.
        file_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        lines = lines.withColumn("dataset", F.url_decode(file_name))
    if partitions > 1 and lines.rdd.getNumPartitions() < partitions:
        lines = lines.repartition(partitions)

    is_valid = F.col("u").isNotNull()
    parsed = (
        lines.select("dataset", "line", parse_edge(F.col("line")))
        .withColumn("status", F.when(is_valid, "valid").otherwise("rejected"))
        .withColumn("line", F.when(~is_valid, F.col("line")))
    )
    if strict and (malformed_row := parsed.filter(~is_valid).first()):
        raise ValueError(
            f"malformed line in {malformed_row.dataset}: {malformed_row.line!r}"
        )

    parsed.write.partitionBy("status", "dataset").parquet(f"{output_dir}/lines")
    # Empty partition values are read back as null, so restore empty dataset names.
    stored = (
        spark.read.schema(parsed.schema)
        .parquet(f"{output_dir}/lines")
        .fillna("", "dataset")
    )
    return (
        stored.filter(F.col("status") == "valid").select("dataset", "u", "v"),
        stored.filter(F.col("status") == "rejected").select("dataset", "line"),
    )


def list_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Return the name of every ``dataset`` that ``read_edges`` finds, including empty datasets."""
    names = set()
    for uri in spark.read.text(path).inputFiles():
        *parent_dirs, file_name = map(unquote, uri.split("/"))
        dataset_dirs = [
            dir_name for dir_name in parent_dirs if dir_name.startswith("dataset=")
        ]
        names.add(
            unquote(dataset_dirs[-1]).removeprefix("dataset=")
            if dataset_dirs
            else file_name
        )
    names_array = F.from_json(F.lit(json.dumps(sorted(names))), "array<string>")
    datasets = spark.range(1, numPartitions=1).select(
        F.explode(names_array).alias("dataset")
    )
    return datasets.replace("__HIVE_DEFAULT_PARTITION__", "")


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each dataset in ``edge_lines``.

    Each line is classified as rejected, a self-loop, the first occurrence of an undirected edge or
    a duplicate. ``loadable`` indicates whether a strict load would succeed; if not,
    ``first_rejected_id`` identifies the first malformed line.
    """
    lines = spark.read.parquet(f"{data_dir}/edge_lines.parquet")
    # Rejected lines have null endpoints, so they form a single group per dataset.
    edge_counts = (
        lines.select("dataset", "line_id", parse_edge(F.col("line")))
        .groupBy(
            "dataset", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        )
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
    )
    u = F.col("u")
    v = F.col("v")
    n_lines = F.col("n_lines")
    return (
        edge_counts.groupBy("dataset")
        .agg(
            F.sum(n_lines).alias("n_lines"),
            F.sum(F.when(u.isNull(), n_lines).otherwise(0)).alias("n_rejected"),
            F.sum(F.when(u == v, n_lines).otherwise(0)).alias("n_loops"),
            F.count_if(u < v).alias("n_distinct_edges"),
            F.sum(F.when(u < v, n_lines - 1).otherwise(0)).alias("n_repeats"),
            F.min(F.when(u.isNull(), F.col("first_id"))).alias("first_rejected_id"),
        )
        .withColumn("loadable", F.col("n_rejected") == 0)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load or audit raw text files.")
    parser.add_argument(
        "job", choices=["read_documents", "read_edges", "edge_file_audit"]
    )
    parser.add_argument(
        "input", help="text file or folder; for the audit, the folder of tables"
    )
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed edge line"
    )
    parser.add_argument(
        "--partitions", type=int, default=1, help="least number of tasks"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(args.job).getOrCreate()
    if args.job == "read_documents":
        read_documents(spark, args.input, args.partitions).write.parquet(args.output)
    elif args.job == "read_edges":
        read_edges(spark, args.input, args.output, args.strict, args.partitions)
    else:
        edge_file_audit(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
