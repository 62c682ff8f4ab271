"""Build a trie of conversation prefixes, so that shared prefixes are computed only once.

Each sequence of turns is fingerprinted with a polynomial rolling hash of its turn hashes, modulo a
prime. Paired with the sequence length, fingerprints form a monoid in which concatenating x and y
gives x + y * base^len(x). A forked conversation (a head shared with a base conversation, followed
by its own tail) can therefore derive all its prefix fingerprints from those of the stored turns,
without being materialized. The same rule combines the blocks used to distribute a long conversation
across tasks.

Prefixes with the same fingerprint form a node. Each prefix references its last turn by the SHA-256
of that turn's role and text. If these references match within every node, then so do the parents
and, by induction, the full prefixes. A mismatch indicates a hash collision, and the trie is rebuilt
with longer fingerprints.

    python -m tallyspark.llm.prefix_trie CONVERSATIONS OUTPUT --forks FORKS
"""

import argparse
import itertools
import random
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.turns import turn_block_id, digest_in_order, assign_turn_positions
from tallyspark.operators.skew import salted_join

# The product of two residues fits in 64 bits. Three hash lanes suffice for a trillion nodes.
PRIME = 2**31 - 1
N_LANES = 3

MEMBER_BLOCK_BITS = 14

PRECEDING_BLOCKS_FRAME = (Window.unboundedPreceding, -1)


class Trie(NamedTuple):
    """Trie tables: ``nodes``, each conversation's terminal node (``ends``), distinct ``turns``."""

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


class FingerprintMonoid(NamedTuple):
    """Monoid of fingerprints, each an array of ``n_lanes`` rolling hashes with different bases."""

    n_lanes: int

    def empty(self) -> Column:
        return F.array_repeat(F.lit(0).cast("long"), self.n_lanes)

    def of_turn(self, turn_ref: Column, position: Column) -> Column:
        """Return the fingerprint term contributed by a turn at ``position``."""
        hashes = [F.xxhash64(F.lit(lane), turn_ref) for lane in range(self.n_lanes)]
        return self.moved(
            F.array(*[F.pmod(value, PRIME) for value in hashes]), position
        )

    def moved(self, fingerprint: Column, offset: Column) -> Column:
        """Multiply by base^offset via repeated squaring; a negative offset shifts turns earlier."""
        bases = [
            random.Random(lane).randrange(2, PRIME) for lane in range(self.n_lanes)
        ]
        rows = [
            ", ".join(f"{pow(base, 2**bit, PRIME)}L" for base in bases)
            for bit in range(31)
        ]
        squares = F.expr("array(" + ", ".join(f"array({row})" for row in rows) + ")")
        exponent = F.pmod(offset.cast("long"), PRIME - 1)
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(exponent)) - 1),
            F.transform(fingerprint, lambda lane: F.try_add(lane, F.lit(0))),
            lambda product, bit: F.when(
                F.getbit(exponent, bit) == 1,
                F.zip_with(
                    product, squares[bit], lambda lane, square: lane * square % PRIME
                ),
            ).otherwise(product),
        )

    def plus(self, left: Column, right: Column, sign: int = 1) -> Column:
        return F.zip_with(left, right, lambda a, b: F.pmod(a + sign * b, PRIME))

    def total(self, name: str, sum_fn: Callable[[Column], Column]) -> Column:
        lanes = [sum_fn(F.col(name)[lane]) for lane in range(self.n_lanes)]
        return F.array(*[F.zeroifnull(lane) % PRIME for lane in lanes])


def add_turn_refs(turns: DataFrame) -> DataFrame:
    """Drop null ``conv_id`` rows, fill null roles and texts, and add ``turn_ref`` and ``n_bytes``."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .select(F.col("conv_id").cast("long"), "turn", role, text)
        .withColumn("turn_ref", F.unhex(F.sha2(content, 256)))
        .withColumn("n_bytes", F.octet_length("text").cast("long"))
    )


def add_prefix_fingerprints(
    indexed_turns: DataFrame, monoid: FingerprintMonoid
) -> DataFrame:
    """Add the 1-based ``position`` and the ``prefix`` fingerprint to each stored turn."""
    block_window = Window.partitionBy("conv_id", "block").orderBy("place")
    block_prefixes = (
        indexed_turns.withColumn(
            "term", monoid.of_turn(F.col("turn_ref"), F.col("place"))
        )
        .withColumn(
            "prefix", monoid.total("term", lambda lane: F.sum(lane).over(block_window))
        )
        .withColumn("ends_block", F.lead("place").over(block_window).isNull())
        .drop("term")
        .checkpoint()
    )
    prev_blocks = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(*PRECEDING_BLOCKS_FRAME)
    )
    block_offsets = (
        block_prefixes.filter(F.col("ends_block"))
        .withColumn("n_before", F.zeroifnull(F.sum("place").over(prev_blocks)))
        .withColumn("term", monoid.moved(F.col("prefix"), F.col("n_before")))
        .withColumn(
            "before", monoid.total("term", lambda lane: F.sum(lane).over(prev_blocks))
        )
        .filter(F.col("n_before") > 0)
        .select("conv_id", "block", "n_before", "before")
    )
    full_prefix = monoid.plus(
        F.col("before"), monoid.moved(F.col("prefix"), F.col("n_before"))
    )
    return block_prefixes.join(block_offsets, ["conv_id", "block"], "left").select(
        "conv_id",
        (F.zeroifnull("n_before") + F.col("place")).alias("position"),
        F.when(F.col("before").isNull(), F.col("prefix"))
        .otherwise(full_prefix)
        .alias("prefix"),
        "turn_ref",
        "n_bytes",
    )


def left_join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup`` onto ``df``, salting to handle skew in the join ``keys``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return salted_join(df, lookup, keys, key_counts, "left", salt_by=["conv_id"])


def expand_conversation_prefixes(
    stored_turns: DataFrame, forks: DataFrame, monoid: FingerprintMonoid
) -> DataFrame:
    """Return one row per conversation prefix, including the empty prefix, with its ``node`` id."""
    lengths = stored_turns.groupBy("conv_id").agg(F.max("position").alias("n_own"))
    n_shared = F.col("n_shared")
    n_head = F.col("n_head")
    n_own = F.col("n_own")
    conversations = (
        left_join_skewed(forks, lengths.toDF("base_id", "n_base"), ["base_id"])
        .join(lengths, "conv_id", "full")
        .fillna(0, ["n_shared", "n_base", "n_own"])
        .withColumn("n_head", F.least(n_shared, "n_base"))
        .withColumn("length", n_head + F.greatest(n_own - n_shared, F.lit(0)))
        .checkpoint()
    )
    heads = left_join_skewed(
        conversations.filter(n_head > 0).withColumn(
            "depth", F.explode(F.sequence(F.lit(1), n_head))
        ),
        stored_turns.withColumnsRenamed({"conv_id": "base_id", "position": "depth"}),
        ["base_id", "depth"],
    )

    # For tails, subtract the replaced turns from the stored prefix and shift it to follow the head.
    head_ends = heads.filter(F.col("depth") == n_head).select("conv_id", "prefix")
    cut_points = stored_turns.select("conv_id", "position", "prefix").toDF(
        "conv_id", "n_shared", "cut"
    )
    tail = monoid.plus(F.col("prefix"), F.coalesce("cut", monoid.empty()), -1)
    full_prefix = monoid.plus(
        F.coalesce("head", monoid.empty()), monoid.moved(tail, n_head - n_shared)
    )
    tails = (
        conversations.filter(n_own > n_shared)
        .join(cut_points, ["conv_id", "n_shared"], "left")
        .join(head_ends.toDF("conv_id", "head"), "conv_id", "left")
        .withColumn(
            "block",
            F.explode(F.sequence(turn_block_id(n_shared), turn_block_id(n_own))),
        )
        .join(
            stored_turns.withColumn("block", turn_block_id(F.col("position"))),
            ["conv_id", "block"],
        )
        .filter(F.col("position") > n_shared)
        .withColumns(
            {"depth": F.col("position") - n_shared + n_head, "prefix": full_prefix}
        )
    )
    roots = conversations.withColumns(
        {
            "depth": F.lit(0),
            "prefix": monoid.empty(),
            "turn_ref": F.lit(None),
            "n_bytes": F.lit(0),
        }
    )
    columns = ["conv_id", "depth", "length", "prefix", "turn_ref", "n_bytes"]
    prefixes = (
        heads.select(columns).union(tails.select(columns)).union(roots.select(columns))
    )
    return prefixes.select(
        "conv_id",
        F.concat(F.array("depth"), "prefix").alias("node"),
        (F.col("depth") == F.col("length")).alias("is_end"),
        "turn_ref",
        "n_bytes",
    )


def subtree_sums(
    prefixes: DataFrame, nodes: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Sum the ``names`` columns of ``nodes`` over each ``node`` and its descendants, in one pass.

    Each node's values are attributed to the smallest ``conv_id`` passing through it. A subtree's
    total is then the sum of the values attributed to its root's conversations at that depth or
    deeper, which is a reverse cumulative sum within each conversation.
    """
    combined = (
        prefixes.select("conv_id", F.col("node")[0].alias("depth"), "node")
        .unionByName(nodes.select("conv_id", "depth", *names), allowMissingColumns=True)
        .withColumn("block", turn_block_id(F.col("depth")))
    )
    later_blocks = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("block"))
        .rowsBetween(*PRECEDING_BLOCKS_FRAME)
    )
    block_offsets = combined.groupBy("conv_id", "block").agg(
        *[
            F.sum(F.sum(name)).over(later_blocks).alias(f"later_{name}")
            for name in names
        ]
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    return (
        combined.withColumns(
            {name: F.zeroifnull(F.sum(name).over(block_window)) for name in names}
        )
        .filter(F.col("node").isNotNull())
        .join(block_offsets, ["conv_id", "block"])
        .groupBy("node")
        .agg(
            *[
                F.sum(F.col(name) + F.zeroifnull(f"later_{name}")).alias(name)
                for name in names
            ]
        )
    )


def build_prefix_trie(turns: DataFrame, forks: DataFrame | None = None) -> Trie:
    """Build the prefix trie from ``turns`` (columns ``conv_id``, ``turn``, ``role``, ``text``).

    A row in the optional ``forks`` table (``conv_id``, ``base_id``, ``n_shared``) replaces a
    conversation's first ``n_shared`` turns with the first ``n_shared`` stored turns of its base, or
    all of them if the base has fewer. A conversation found only in ``forks`` has no turns of its own.

    ``nodes`` has one row per distinct prefix, including the empty root. A node's members are the
    conversations that start with its prefix. Each node has an opaque id, ``node``, and:

    - ``conv_id``, its smallest member id, and ``depth``, which together also form a unique key;
    - ``parent_conv_id``, its parent's ``conv_id``, and ``turn_ref``, the key of its last turn in
      ``turns``; both are null for the root;
    - ``n_convs`` and ``n_children``, its member and child counts;
    - ``n_leaves`` and ``saved_bytes``, summed over the node and its descendants; the latter is the
      UTF-8 text saved by reading each turn once instead of once per member.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.

    Rows are ordered by turn, nulls first, with ties broken by role and then text. A null role or
    text is treated as empty, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` and any extra columns are ignored. If a conversation has several forks, the smallest
    ``(base_id, n_shared)`` is used, and a null or negative ``n_shared`` is treated as 0. Texts are
    hashed without truncation. With no conversations, the trie has no nodes, not even the root.
    """
    if forks is None:
        forks = turns.sparkSession.createDataFrame(
            [], "conv_id long, base_id long, n_shared long"
        )
    base_id = F.col("base_id").cast("long").alias("base_id")
    n_shared = F.greatest("n_shared", F.lit(0)).cast("long").alias("n_shared")
    forks = (
        forks.filter(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.min(F.struct(base_id, n_shared)).alias("fork"))
        .select("conv_id", "fork.*")
    )
    turns = add_turn_refs(turns)
    indexed_turns = assign_turn_positions(turns, "conv_id").drop("turn", "role", "text")

    for monoid in map(FingerprintMonoid, itertools.count(N_LANES)):
        stored_turns = add_prefix_fingerprints(indexed_turns, monoid).checkpoint()
        prefixes = expand_conversation_prefixes(
            stored_turns, forks, monoid
        ).checkpoint()
        collision_metrics = Observation()
        nodes = (
            prefixes.groupBy("node")
            .agg(
                F.min("conv_id").alias("conv_id"),
                F.count("*").alias("n_convs"),
                F.bool_and("is_end").cast("long").alias("n_leaves"),
                ((F.count("*") - 1) * F.max("n_bytes")).alias("saved_bytes"),
                F.min("turn_ref").alias("turn_ref"),
                (F.min("turn_ref") != F.max("turn_ref")).alias("collided"),
            )
            .observe(collision_metrics, F.count_if("collided").alias("collisions"))
            .withColumn("depth", F.col("node")[0])
            .checkpoint()
        )
        if not collision_metrics.get["collisions"]:
            break

    depth = F.col("depth")
    last_turn = monoid.of_turn(F.col("turn_ref"), depth)
    parent_hash = monoid.plus(F.slice("node", 2, monoid.n_lanes), last_turn, -1)
    nodes = nodes.withColumn(
        "parent", F.when(depth > 0, F.concat(F.array(depth - 1), parent_hash))
    )
    child_counts = nodes.groupBy("parent").agg(F.count("*").alias("n_rows"))
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    sum_cols = ["n_leaves", "saved_bytes"]
    enriched_nodes = (
        salted_join(
            nodes.drop(*sum_cols),
            parents,
            ["parent"],
            child_counts,
            "left",
            salt_by=["node"],
        )
        .join(child_counts.toDF("node", "n_children"), "node", "left")
        .join(subtree_sums(prefixes, nodes, sum_cols), "node")
        .fillna(0, ["n_children"])
    )
    count_cols = ["n_convs", "n_children", *sum_cols]
    return Trie(
        nodes=enriched_nodes.select(
            "conv_id", "depth", "parent_conv_id", *count_cols, "turn_ref", "node"
        ),
        ends=prefixes.filter(F.col("is_end")).select("conv_id", "node"),
        turns=turns.select("turn_ref", "role", "text").distinct(),
    )


def describe_nodes(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256`` added and the opaque id columns dropped.

    ``ends_sha256`` hashes the sorted, comma-separated ids of the conversations ending at the node.
    """
    conv_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    blocks = trie.ends.groupBy(
        "node", F.shiftright("conv_id", MEMBER_BLOCK_BITS).alias("block")
    )
    digests = digest_in_order(
        blocks.agg(conv_ids.alias("ids")),
        "node",
        "block",
        F.col("ids"),
        ",",
        "ends_sha256",
    )
    return (
        trie.nodes.join(digests, "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
        .drop("node", "turn_ref")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Build the trie of conversations' prefixes."
    )
    parser.add_argument(
        "conversations", help="Parquet table of conv_id, turn, role and text"
    )
    parser.add_argument(
        "output", help="new folder for the tables nodes, ends and turns"
    )
    parser.add_argument(
        "--forks", help="Parquet table of conv_id, base_id and n_shared"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("prefix trie").getOrCreate()
    forks = spark.read.parquet(args.forks) if args.forks else None
    trie = build_prefix_trie(spark.read.parquet(args.conversations), forks)
    for name, table in trie._asdict().items():
        table.write.parquet(f"{args.output}/{name}")


if __name__ == "__main__":
    main()
