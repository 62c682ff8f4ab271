"""Find cohesive subgraphs: k-cores, k-trusses, connected components and triangle communities.

Every job reads ``graph_edges`` (u, v) from ``data_dir`` as one simple undirected graph, and
iterates until convergence. Each round is saved in the shared checkpoint directory, so a lost
executor costs at most the round in progress. ``graph_dir`` points to an adjacency list store
shared with other triangle jobs.

    python -m tallyspark.plans.cohesion k_truss DATA_DIR OUTPUT --k 5
"""

import argparse
import functools
import itertools
import math
import operator
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.components import (
    ENDPOINT_COLUMNS,
    MemberColumns,
    connected_components,
)
from tallyspark.operators.graph_store import load_graph
from tallyspark.operators.pieces import partition_graph
from tallyspark.operators.skew import salted_join
from tallyspark.operators.triangles import repartition_by_first_vertex
from tallyspark.workspace import (
    ROWS_PER_TASK,
    new_work_dir_path,
    sized_tasks,
    materialize,
)

# Triangles list their vertices in rank order, so an edge has the same key in all of its triangles.
TRIANGLE_EDGE_COLUMNS = (("u", "v"), ("u", "w"), ("v", "w"))

MAX_BROADCAST_ROWS = 1_000_000
# Peeling that has not converged after this many rounds is probably following long removal chains.
ROUNDS_PER_CASCADE = 10
# Larger graphs need more rounds even without chains, and their cascades cost far more rounds. Allow
# another ROUNDS_PER_CASCADE for each factor of four by which the member count exceeds this value.
SMALL_GRAPH_MAX_MEMBERS = 250_000
ROWS_PER_PIECE = 300_000
# Limits on bucket reactivations, per round and on average. Beyond them, regular rounds are cheaper.
MAX_REACTIVATED_BUCKETS = 1_000
RERUNS_PER_BUCKET = 3


def count_supports(groups: DataFrame, members: MemberColumns) -> DataFrame:
    """Return each member's ``support`` (its group count), keyed by the first member's columns."""
    key = list(members[0])
    stacked_members = F.stack(F.lit(len(members)), *itertools.chain(*members)).alias(
        *key
    )
    return (
        groups.select(stacked_members).groupBy(key).agg(F.count("*").alias("support"))
    )


def filter_groups_by_members(
    targets: DataFrame, groups: DataFrame, members: MemberColumns
) -> DataFrame:
    """Return the groups containing any member of ``targets``, which must fit in a broadcast."""
    # Join on a hash, since a single long is several times faster to look up than two columns.
    # Verify matches with array_contains, because an equality would become part of the join key.
    lookup = F.broadcast(
        targets.select(F.xxhash64(*targets.columns), F.array(F.array(*targets.columns)))
    )
    match_cols = [f"match_{i}" for i in range(len(members))]
    for member, name in zip(members, match_cols):
        hash_matches = F.xxhash64(*member) == F.col(f"{name}_hash")
        key_matches = F.array_contains(name, F.array(*member))
        groups = groups.join(
            lookup.toDF(f"{name}_hash", name), hash_matches & key_matches, "left"
        )
    return groups.dropna(how="all", subset=match_cols)


def add_bloom_filter_flags(
    groups: DataFrame, members: MemberColumns, targets: DataFrame, n_targets: int
) -> DataFrame:
    """Add a flag per member that is true for all ``targets`` and for a few false positives.

    The flags come from a blocked Bloom filter of bounded size; each member sets bits in one word.
    """
    n_words = max(min(n_targets // 2, MAX_BROADCAST_ROWS), 1)

    def get_word_and_mask(member: Iterable[str]) -> tuple[Column, Column]:
        member_hash = F.xxhash64(*member)
        one = F.lit(1).cast("long")
        shifts = [
            F.shiftright(member_hash, n).bitwiseAND(63).cast("int")
            for n in (40, 46, 52)
        ]
        bits = [F.call_function("shiftleft", one, shift) for shift in shifts]
        return F.pmod(member_hash, n_words), functools.reduce(Column.bitwiseOR, bits)

    word, mask = get_word_and_mask(targets.columns)
    bloom_df = F.broadcast(
        targets.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    for i, member in enumerate(members):
        word, mask = get_word_and_mask(member)
        groups = (
            groups.withColumn("word", word)
            .join(bloom_df, "word", "left")
            .withColumn(f"suspect_{i}", F.col("bits").bitwiseAND(mask).eqNullSafe(mask))
            .drop("word", "bits")
        )
    return groups


def split_groups(
    groups: DataFrame,
    supports: DataFrame,
    members: MemberColumns,
    removed: DataFrame,
    n_removed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the groups with no ``removed`` member, and those with at least one.

    Only candidate groups that pass the Bloom filter are shuffled for the exact comparison.
    """
    work_dir = new_work_dir_path(groups.sparkSession, "split")
    columns = groups.columns
    flags = [f"suspect_{i}" for i in range(len(members))]
    is_candidate = functools.reduce(operator.or_, map(F.col, flags))
    flagged = add_bloom_filter_flags(groups, members, removed, n_removed)
    candidates = materialize(flagged.where(is_candidate), f"{work_dir}/suspects")

    key = [f"member_{name}" for name in members[0]]
    stack_cols = [
        name for member, flag in zip(members, flags) for name in (*member, flag)
    ]
    stacked_members = F.stack(F.lit(len(members)), *stack_cols).alias(
        *key, "is_suspect"
    )
    probes = (
        candidates.select(*columns, stacked_members)
        .where("is_suspect")
        .drop("is_suspect")
    )
    hits = salted_join(
        probes, removed.toDF(*key), key, supports.toDF(*key, "n_rows"), "left_semi"
    )
    dropped_groups = materialize(hits.select(columns).distinct(), f"{work_dir}/lost")
    false_positives = candidates.select(columns).join(
        dropped_groups, columns, "left_anti"
    )
    return (
        flagged.where(~is_candidate).select(columns).union(false_positives),
        dropped_groups,
    )


def find_cascade_regions(
    groups: DataFrame,
    supports: DataFrame,
    members: MemberColumns,
    min_support: int,
    slack: int,
) -> DataFrame:
    """Return the connected regions of at-risk members that include one below ``min_support``.

    A member is at risk if its support is below ``min_support + slack``. There is one row per member
    and ``group``, with the member's ``support`` and its region's root and ``n_rows``.
    """
    key = list(members[0])
    root = [f"root_{name}" for name in key]
    stacked_members = F.stack(F.lit(len(members)), *itertools.chain(*members)).alias(
        *key
    )
    memberships = groups.select(
        F.concat_ws(",", *groups.columns).alias("group"), stacked_members
    )
    at_risk = supports.where(F.col("support") < min_support + slack)
    first_member = F.min(F.struct(*key)).over(Window.partitionBy("group"))
    edges = (
        salted_join(memberships, at_risk, key, supports.toDF(*key, "n_rows"), "inner")
        .select(
            "*",
            *[first_member[name].alias(root_col) for name, root_col in zip(key, root)],
        )
        .checkpoint()
    )
    labeled = (
        edges.drop(*root)
        .join(connected_components(edges, (key, root)), key)
        .checkpoint()
    )
    regions = labeled.groupBy(root).agg(
        F.count("*").alias("n_rows"), F.min("support").alias("weakest")
    )
    unstable_regions = regions.where(F.col("weakest") < min_support)
    return salted_join(labeled, unstable_regions, root, regions, "inner").checkpoint()


def peel_in_memory(
    pdf: pd.DataFrame,
    key: list[str],
    min_support: int,
    dropped_groups: Iterable[str] = (),
) -> np.ndarray:
    """Return a row mask of the members that peeling removes after deleting ``dropped_groups``."""
    member_keys = list(pdf[key].itertuples(index=False, name=None))
    support = dict(zip(member_keys, pdf["support"]))
    groups_by_member = defaultdict(list)
    members_by_group = defaultdict(list)
    for member, group in zip(member_keys, pdf["group"]):
        groups_by_member[member].append(group)
        members_by_group[group].append(member)
    for group in dropped_groups:
        for member in members_by_group.pop(group, ()):
            support[member] -= 1

    removal_queue = [member for member in support if support[member] < min_support]
    for member in removal_queue:
        for group in groups_by_member[member]:
            for neighbor in members_by_group.pop(group, ()):
                support[neighbor] -= 1
                if support[neighbor] == min_support - 1:
                    removal_queue.append(neighbor)
    return np.array(
        [support[member] < min_support for member in member_keys], dtype=bool
    )


def assign_region_buckets(
    regions: DataFrame, key: list[str], n_buckets: int
) -> DataFrame:
    """Assign each member of ``regions`` a ``bucket``, colocating it with most nearby members.

    If a group spans several buckets, its rows list all of them in ``buckets``.
    """
    memberships = regions.select(
        *key, "group", "support", F.xxhash64(*key).alias("node")
    )
    group_window = Window.partitionBy("group")
    edges = (
        memberships.withColumn("ends", F.collect_list("node").over(group_window))
        .select("node", F.explode("ends"), "support")
        .toDF("u", "v", "weight")
        .where(F.col("u") != F.col("v"))
    )
    return (
        memberships.join(
            partition_graph(edges, ROWS_PER_PIECE).toDF("node", "piece"), "node"
        )
        .select(
            *key,
            "group",
            "support",
            F.pmod(F.xxhash64("piece"), n_buckets).alias("bucket"),
        )
        .withColumn("buckets", F.collect_set("bucket").over(group_window))
        .withColumn("buckets", F.when(F.size("buckets") > 1, F.col("buckets")))
    )


def relay(
    regions: DataFrame, key: list[str], min_support: int, n_buckets: int
) -> DataFrame:
    """Return members that peeling removes from ``regions`` that are too large for one task.

    Each bucket of graph partitions is peeled to convergence and reports dropped groups to the
    buckets that share them. Only those buckets are reprocessed, so a removal chain costs one round
    per partition rather than per member. If removals keep reactivating most buckets, they are not
    following a chain, and a partial result is returned.
    """
    spark = regions.sparkSession
    work_dir = new_work_dir_path(spark, "relay")
    bucketed = assign_region_buckets(regions, key, n_buckets).repartitionByRange(
        n_buckets, "bucket"
    )
    memberships = materialize(
        bucketed.sortWithinPartitions("bucket"), f"{work_dir}/rows"
    )

    def peel_bucket(pdf: pd.DataFrame, dropped_pdf: pd.DataFrame) -> pd.DataFrame:
        removed = pdf[peel_in_memory(pdf, key, min_support, dropped_pdf["group"])]
        should_propagate = removed["buckets"].notna() & ~removed["group"].isin(
            dropped_pdf["group"]
        )
        removed = removed.assign(
            buckets=removed["buckets"].where(should_propagate, None)
        )
        return removed[should_propagate | ~removed.duplicated(key)]

    removed = spark.createDataFrame([], memberships.schema)
    is_active = F.lit(True)
    reruns_left = RERUNS_PER_BUCKET * n_buckets
    for iteration in itertools.count():
        dropped = removed.select("group", F.explode("buckets").alias("bucket")).where(
            is_active
        )
        peeled = (
            memberships.where(is_active)
            .groupBy("bucket")
            .cogroup(dropped.groupBy("bucket"))
            .applyInPandas(peel_bucket, memberships.schema)
            .withColumn("round", F.lit(iteration))
        )
        peeled.write.parquet(f"{work_dir}/gone", mode="append")
        removed = spark.read.schema(peeled.schema).parquet(f"{work_dir}/gone")
        active_buckets = (
            removed.where(F.col("round") == iteration)
            .select(F.explode(F.array_remove("buckets", F.col("bucket"))))
            .distinct()
            .take(MAX_REACTIVATED_BUCKETS + 1)
        )
        if not 0 < len(active_buckets) <= min(reruns_left, MAX_REACTIVATED_BUCKETS):
            return removed.select(key)
        reruns_left -= len(active_buckets)
        is_active = F.col("bucket").isin([bucket for (bucket,) in active_buckets])


def find_cascading_removals(
    groups: DataFrame,
    supports: DataFrame,
    members: MemberColumns,
    min_support: int,
    slack: int,
) -> DataFrame:
    """Return members that peeling is guaranteed to remove, following chains of any length.

    Removals propagate through at-risk members, whose support is below ``min_support + slack``. Each
    connected region of them is peeled to convergence in one task, or across partitions by ``relay``
    if it is too large. The result may be incomplete but has no false positives.

    A member with no surplus support is removed as soon as it loses any group. A connected region of
    such members is therefore removed entirely without peeling, regardless of its size.
    """
    key = list(members[0])
    root = [f"root_{name}" for name in key]
    regions = find_cascade_regions(groups, supports, members, min_support, slack)
    is_large = F.col("n_rows") > ROWS_PER_PIECE
    n_small, n_large = regions.agg(F.count_if(~is_large), F.count_if(is_large)).first()

    def peel_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.loc[peel_in_memory(pdf, key, min_support), key].drop_duplicates()

    def get_num_buckets(n_rows: int) -> int:
        return n_rows // ROWS_PER_PIECE * 4 + 1

    removed = (
        regions.where(~is_large)
        .groupBy(F.pmod(F.xxhash64(*root), get_num_buckets(n_small)).alias("bucket"))
        .applyInPandas(peel_bucket, supports.select(key).schema)
    )
    if n_large:
        no_surplus_regions = find_cascade_regions(
            groups, supports, members, min_support, slack=1
        )
        removed = removed.union(no_surplus_regions.select(key))
        # Defer graph partitioning to the next cascade if a large region was removed without it.
        if no_surplus_regions.where(is_large).isEmpty():
            large_df = regions.where(is_large)
            removed = removed.union(
                relay(large_df, key, min_support, get_num_buckets(n_large))
            )
    return removed.distinct().checkpoint()


def rounds_before_cascade(n_members: int) -> int:
    return ROUNDS_PER_CASCADE * (
        1 + int(math.log(max(n_members / SMALL_GRAPH_MAX_MEMBERS, 1), 4))
    )


def peel(
    groups: DataFrame, members: MemberColumns, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Remove members in fewer than ``min_support`` groups, and their groups, until convergence.

    Returns the members' supports before and after peeling.

    Supports are counted once and then decremented as groups are dropped. Rounds with many removals
    rewrite the groups. Once there are few removals, which happens quickly, the groups are left
    unchanged and only the growing list of removed members is broadcast. Each round advances a
    removal chain by just one step, so a cascade resolves whole chains every few rounds.
    """
    spark = groups.sparkSession
    work_dir = new_work_dir_path(spark, "peel")
    key = list(members[0])
    has_low_support = F.col("support") < min_support
    # Removing a member drops fewer than min_support groups, so this also bounds the decrements.
    max_removed = MAX_BROADCAST_ROWS // (min_support * len(members))
    updated_support = (F.col("support") - F.zeroifnull("n_lost")).alias("support")
    slack = min_support

    # Small files bound the size of each task's aggregation hash table.
    groups.write.option("maxRecordsPerFile", ROWS_PER_TASK).parquet(
        f"{work_dir}/groups"
    )
    groups = spark.read.schema(groups.schema).parquet(f"{work_dir}/groups")
    with sized_tasks(spark, groups.count()):
        supports = materialize(count_supports(groups, members), f"{work_dir}/supports")
    initial_supports = supports
    rounds_left = cascade_interval = rounds_before_cascade(supports.count())

    for step in itertools.count():
        removed = supports.where(has_low_support).select(key)
        if rounds_left <= 0:
            removed = find_cascading_removals(
                groups, supports, members, min_support, slack
            )
            rounds_left = cascade_interval
            slack = slack + min_support
        n_removed = removed.count()
        rounds_left -= 1

        while n_removed <= max_removed and (rounds_left > 0 or n_removed == 0):
            rounds_left -= 1
            decrements = count_supports(
                filter_groups_by_members(removed, groups, members), members
            )
            decrements = F.broadcast(decrements.toDF(*key, "n_lost"))
            remaining = supports.join(decrements, key, "left").select(
                *key, updated_support
            )
            # Write to Parquet because checkpoint() would keep the planner's size estimate, which
            # is multiplied by every join and overflows after a few dozen rounds.
            stats = Observation()
            removed_dir = f"{work_dir}/removed-{step}-after-{n_removed}"
            removed = remaining.where(has_low_support).select(key)
            removed.observe(stats, F.count("*").alias("n")).write.parquet(removed_dir)
            removed = spark.read.schema(removed.schema).parquet(removed_dir)
            if stats.get["n"] == n_removed:
                return initial_supports, remaining.where(~has_low_support)
            n_removed = stats.get["n"]

        retained, dropped = split_groups(groups, supports, members, removed, n_removed)
        groups = materialize(retained, f"{work_dir}/groups-{step}")
        decrements = count_supports(dropped, members).toDF(*key, "n_lost")
        remaining = supports.join(decrements, key, "left").select(*key, updated_support)
        supports = materialize(
            remaining.where(F.col("support") > 0), f"{work_dir}/supports-{step}"
        )


def k_core(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Return the largest set of vertices that each have at least ``k`` neighbors in the set.

    ``degree`` counts a vertex's neighbors in the whole graph and ``core_degree`` in the core.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    edges = (
        spark.read.parquet(f"{data_dir}/graph_edges.parquet")
        .where(F.col("u") != F.col("v"))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )
    degrees, core_degrees = peel(edges, ENDPOINT_COLUMNS, k)
    return degrees.toDF("vertex", "degree").join(
        core_degrees.toDF("vertex", "core_degree"), "vertex"
    )


def k_truss(
    spark: SparkSession, data_dir: str, k: int = 5, graph_dir: str | None = None
) -> DataFrame:
    """Return the largest set of edges that each lie in at least ``k - 2`` triangles of the set.

    Edges are ordered as ``u < v``, and ``triangles`` is their triangle count within the truss.
    """
    if k < 3:
        raise ValueError(f"k must be at least 3, got {k}")
    graph = load_graph(spark, data_dir, graph_dir)
    _, truss = peel(graph.triangles, TRIANGLE_EDGE_COLUMNS, k - 2)
    return truss.select(
        F.least("u", "v").alias("u"),
        F.greatest("u", "v").alias("v"),
        F.col("support").alias("triangles"),
    )


def component_triangles(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Return ``n_vertices``, ``n_edges`` and ``triangles`` of each connected ``component``.

    A component is identified by its smallest vertex.
    """
    graph = load_graph(spark, data_dir, graph_dir)
    # Attribute each edge and triangle to its first vertex.
    counts = (
        graph.triangles.unionByName(graph.edges, allowMissingColumns=True)
        .groupBy("u")
        .agg(
            F.count_if(F.col("w").isNull()).alias("n_edges"),
            F.count("w").alias("triangles"),
        )
    )
    return (
        connected_components(graph.edges, ENDPOINT_COLUMNS)
        .join(counts, "u", "left")
        .groupBy("root_u")
        .agg(
            F.min("u").alias("component"),
            F.count("*").alias("n_vertices"),
            F.sum("n_edges").alias("n_edges"),
            F.sum("triangles").alias("triangles"),
        )
        .drop("root_u")
    )


def triangle_communities(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Return the communities formed by chains of triangles that share an edge.

    Each row identifies a community by its smallest edge ``u < v`` and gives its ``n_vertices``,
    ``n_edges`` and ``triangles``. Communities may share vertices, but never an edge.

    Communities are computed as connected components of edges, linked by triangles. Linking the
    triangles directly would generate every pair of triangles on a high-support edge.
    """
    graph = load_graph(spark, data_dir, graph_dir)
    triangles_dir = new_work_dir_path(spark, "triangles")
    graph.triangles.write.parquet(triangles_dir)
    triangles = spark.read.schema(graph.triangles.schema).parquet(triangles_dir)

    counts_by_first_edge = triangles.groupBy("u", "v").agg(
        F.count("*").alias("triangles")
    )
    # Emit both endpoints to count vertices, but attribute the edge's counts only to the smaller.
    low = F.least("u", "v")
    high = F.greatest("u", "v")
    null = F.lit(None)
    endpoints = F.stack(F.lit(2), low, high, "triangles", high, null, null)
    root = ["root_u", "root_v"]
    return (
        connected_components(
            repartition_by_first_vertex(triangles), TRIANGLE_EDGE_COLUMNS
        )
        .join(counts_by_first_edge, ["u", "v"], "left")
        .select(*root, endpoints.alias("u", "v", "triangles"))
        .groupBy(*root, "u")
        .agg(
            F.min("v").alias("v"),
            F.count("v").alias("n_edges"),
            F.sum("triangles").alias("triangles"),
        )
        .groupBy(*root)
        .agg(
            F.min("u").alias("u"),
            F.min_by("v", "u").alias("v"),
            F.count("*").alias("n_vertices"),
            F.sum("n_edges").alias("n_edges"),
            F.sum("triangles").alias("triangles"),
        )
        .drop(*root)
    )


JOBS = (k_core, k_truss, component_triangles, triangle_communities)


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        description="Find a graph's dense regions.", argument_default=argparse.SUPPRESS
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder that holds graph_edges.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--k", type=int, help="order of the core or truss")
    parser.add_argument(
        "--graph-dir", help="folder in which jobs share the neighbor lists"
    )
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")

    spark = SparkSession.builder.appName(job_name).getOrCreate()
    jobs[job_name](spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
