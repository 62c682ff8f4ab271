"""Generate and print triangle count reports from raw edge files, with one row per file.

``compare`` reports both the vertex-coloring and edge-group estimates. ``count`` reports the
median coloring estimate if its flag is 0, and the exact count otherwise. ``time`` treats all
input as a single graph and reports one row per method with its running time.

    python -m tallyspark.plans.triangle_reports compare COLORS REPETITIONS PATH [--seed N]
    python -m tallyspark.plans.triangle_reports count COLORS REPETITIONS FLAG PATH
    python -m tallyspark.plans.triangle_reports time COLORS REPETITIONS PATH [--partitions N]

All commands write the ``lines`` (valid and rejected) and ``report`` tables under ``--output-dir``.
"""

import argparse
import functools
import logging
import statistics
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.coloring import random_color, random_edge_group
from tallyspark.operators.triangles import build_graph
from tallyspark.sources.text_files import list_datasets, read_edges
from tallyspark.workspace import ensure_checkpoint_dir, new_work_dir_path

logger = logging.getLogger(__name__)

# Limits console output only; the full report is always written.
MAX_PRINTED_ROWS = 1_000


def median_color_estimates(
    edges: DataFrame, colors: int, repetitions: int, seed: int
) -> DataFrame:
    """Return the median triangle ``estimate`` per ``dataset`` over independent random colorings.

    All colorings are computed in a single pass over the edges. Datasets where no coloring finds a
    triangle are omitted.
    """
    keys, run = ["dataset", "run"], F.col("run")
    run_ids = F.explode(F.sequence(F.lit(1), F.lit(repetitions)))
    monochromatic_edges = edges.withColumn("run", run_ids).filter(
        random_color(F.col("u"), colors, seed, run)
        == random_color(F.col("v"), colors, seed, run)
    )
    nonzero_estimates = F.sort_array(F.collect_list("estimate"))
    zero_padding = F.array_repeat(F.lit(0), repetitions - F.size(nonzero_estimates))
    ranked = F.col("ranked")
    return (
        build_graph(monochromatic_edges, keys)
        .triangles.groupBy(*keys)
        .agg((F.count("*") * colors**2).alias("estimate"))
        .groupBy("dataset")
        .agg(F.concat(zero_padding, nonzero_estimates).alias("ranked"))
        .select(
            "dataset",
            F.floor((ranked[(repetitions - 1) // 2] + ranked[repetitions // 2]) / 2),
        )
        .toDF("dataset", "estimate")
    )


def triangle_estimator_report(
    spark: SparkSession,
    path: str,
    output_dir: str,
    colors: int = 4,
    repetitions: int = 5,
    seed: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Return ``n_edges`` and both triangle estimates for each dataset.

    ``n_edges`` counts valid lines, including duplicates and self-loops. ``node_color_estimate`` is
    the median over ``repetitions`` runs; ``edge_group_estimate`` comes from a single run. Logs each
    estimator's running time, excluding load time.
    """
    if colors < 1 or repetitions < 1:
        raise ValueError("colors and repetitions must be at least 1")
    edges, _ = read_edges(spark, path, output_dir, strict)
    edge_counts = (
        edges.unionByName(list_datasets(spark, path), allowMissingColumns=True)
        .groupBy("dataset")
        .agg(F.count("u").alias("n_edges"))
    )

    color_start = time.perf_counter()
    color_estimates = median_color_estimates(
        edges, colors, repetitions, seed
    ).checkpoint()
    color_end = time.perf_counter()
    edge_group = functools.partial(random_edge_group, groups=colors, seed=seed)
    group_estimates = (
        build_graph(edges, ["dataset"], edge_group=edge_group)
        .triangles.groupBy("dataset")
        .agg((F.count("*") * colors**2).alias("edge_group_estimate"))
        .checkpoint()
    )
    logger.info(
        "Vertex colors took %.2f s per repetition",
        (color_end - color_start) / repetitions,
    )
    logger.info("Edge groups took %.2f s", time.perf_counter() - color_end)
    return (
        edge_counts.withColumns(
            {"colors": F.lit(colors), "repetitions": F.lit(repetitions)}
        )
        .join(
            color_estimates.withColumnRenamed("estimate", "node_color_estimate"),
            "dataset",
            "left",
        )
        .join(group_estimates, "dataset", "left")
        .fillna(0)
    )


def triangle_report(
    spark: SparkSession,
    path: str,
    output_dir: str,
    colors: int = 4,
    repetitions: int = 1,
    exact: bool = True,
    seed: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Return ``n_edges``, ``n_rejected`` and either ``triangles`` or ``estimate`` per dataset.

    The exact count runs once and does not depend on ``colors`` or ``repetitions``, which are only
    passed through to the output.
    """
    if colors < 1 or repetitions < 1:
        raise ValueError("colors and repetitions must be at least 1")
    edges, rejected = read_edges(spark, path, output_dir, strict)
    line_counts = (
        edges.unionByName(
            rejected.withColumn("line", F.lit("")), allowMissingColumns=True
        )
        .unionByName(list_datasets(spark, path), allowMissingColumns=True)
        .groupBy("dataset")
        .agg(F.count("u").alias("n_edges"), F.count("line").alias("n_rejected"))
    )

    if exact:
        triangles = build_graph(edges, ["dataset"]).triangles
        triangle_counts = triangles.groupBy("dataset").agg(
            F.count("*").alias("triangles")
        )
    else:
        triangle_counts = median_color_estimates(edges, colors, repetitions, seed)
    return (
        line_counts.withColumns(
            {"colors": F.lit(colors), "repetitions": F.lit(repetitions)}
        )
        .join(triangle_counts, "dataset", "left")
        .fillna(0)
    )


def time_triangle_methods(
    edges: DataFrame,
    colors: int = 4,
    repetitions: int = 5,
    partitions: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Benchmark each ``method`` on ``edges``, returning ``triangles`` and ``mean_ms`` per run.

    The methods are the median of ``repetitions`` vertex colorings, one edge-group estimate, and the
    exact count. ``n_edges`` counts rows with no null endpoint, including duplicates and self-loops.
    Before timing starts, the edges are repartitioned to ``partitions`` (default: one per core) and
    checkpointed. Runs execute sequentially and share no work, so their timings are independent.
    """
    spark = edges.sparkSession
    partitions = (
        spark.sparkContext.defaultParallelism if partitions is None else partitions
    )
    if min(colors, repetitions, partitions) < 1:
        raise ValueError("colors, repetitions and partitions must be at least 1")
    ensure_checkpoint_dir(spark)
    valid_edges = edges.select("u", "v").dropna().repartition(partitions).checkpoint()
    n_edges = valid_edges.count()

    u, v = F.col("u"), F.col("v")
    color_subgraphs = [
        valid_edges.filter(
            random_color(u, colors, seed, run) == random_color(v, colors, seed, run)
        )
        for run in range(1, repetitions + 1)
    ]
    assign_edge_group = functools.partial(random_edge_group, groups=colors, seed=seed)
    report_rows = []
    for method, runs, edge_group, scale in (
        ("node_colors", color_subgraphs, None, colors**2),
        ("edge_groups", [valid_edges], assign_edge_group, colors**2),
        ("exact", [valid_edges], None, 1),
    ):
        results, durations = [], []
        for run_edges in runs:
            start_time = time.perf_counter()
            results.append(
                scale * build_graph(run_edges, edge_group=edge_group).triangles.count()
            )
            durations.append(time.perf_counter() - start_time)
            logger.info(
                "A run of %s gave %d in %.2f s", method, results[-1], durations[-1]
            )
        median = (statistics.median_low(results) + statistics.median_high(results)) // 2
        report_rows.append(
            (
                method,
                len(runs),
                n_edges,
                median,
                int(1000 * statistics.fmean(durations)),
            )
        )
    return spark.createDataFrame(
        report_rows,
        "method string, runs int, n_edges long, triangles long, mean_ms long",
    )


def triangle_timing_report(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Run ``time_triangle_methods`` on the ``graph_edges`` table, forwarding ``settings``."""
    return time_triangle_methods(
        spark.read.parquet(f"{data_dir}/graph_edges.parquet"), **settings
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Report the triangles in edge files.")
    commands = parser.add_subparsers(dest="command", required=True)
    compare = commands.add_parser(
        "compare", help="estimate by vertex colors and by edge groups"
    )
    count = commands.add_parser(
        "count", help="estimate by vertex colors, or count exactly"
    )
    timing = commands.add_parser(
        "time", help="time both estimators and the exact count"
    )
    timing.add_argument(
        "--partitions", type=int, default=32, help="parts to load the edges into"
    )
    timing.add_argument(
        "--table", action="store_true", help="the path is a Parquet table of u, v"
    )
    for command in (compare, count, timing):
        command.add_argument("colors", type=int)
        command.add_argument("repetitions", type=int)
        if command is count:
            command.add_argument(
                "flag", type=int, help="0 estimates, any other counts exactly"
            )
        command.add_argument("path", help="file or folder of headerless u,v lines")
        command.add_argument("--seed", type=int, default=0)
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
        command.add_argument(
            "--output-dir", help="default: a new folder in spark.checkpoint.dir"
        )
    args = parser.parse_args(argv)
    if min(args.colors, args.repetitions, getattr(args, "partitions", 1)) < 1:
        parser.error("colors, repetitions and partitions must be at least 1")

    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("triangle_report").getOrCreate()
    output_dir = args.output_dir or new_work_dir_path(spark, "triangle_report")
    settings = {
        name: getattr(args, name)
        for name in ("colors", "repetitions", "seed", "strict")
    }
    start_time = time.perf_counter()
    if args.command == "compare":
        report = triangle_estimator_report(spark, args.path, output_dir, **settings)
    elif args.command == "count":
        report = triangle_report(
            spark, args.path, output_dir, exact=args.flag != 0, **settings
        )
    else:
        strict, settings["partitions"] = settings.pop("strict"), args.partitions
        if args.table:
            edges = spark.read.parquet(args.path)
        else:
            edges, _ = read_edges(spark, args.path, output_dir, strict, args.partitions)
        param_cols = {
            name: F.lit(value)
            for name, value in {"path": args.path, **settings}.items()
        }
        report = time_triangle_methods(edges, **settings).withColumns(param_cols)
    report.write.parquet(f"{output_dir}/report")
    elapsed = time.perf_counter() - start_time

    saved_report = spark.read.parquet(f"{output_dir}/report")
    saved_report.orderBy(saved_report.columns[0]).show(MAX_PRINTED_ROWS, truncate=False)
    print(f"Running time: {elapsed:.1f} s. Tables are in {output_dir}.")


if __name__ == "__main__":
    main()
