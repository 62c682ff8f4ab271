"""Repair conversation structure with minimum-cost edits, using generalised LR (GLR) parsing.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant exchanges. At each row the parser forks its stack for every edit the grammar allows:
Keep, Rerole, Delete, or Insert an empty turn first. Forks share their stack prefixes, and forks in
the same state are merged, keeping the minimum (cost, audit), where the audit is the string of edit
initials. See Tomita, "Efficient parsing for natural language" (1986), and Aho and Peterson,
"A minimum distance error-correcting parser for context-free languages" (1972).

No task parses a whole conversation. Each block of turns is parsed from every possible entry state,
a small per-block summary determines the minimum-cost path through all blocks, and each block then
emits its part of that path. The parser reads one role letter per row, never the text.

    python -m tallyspark.llm.conversation_repair CONVERSATIONS OUTPUT
"""

import argparse
import functools
import json
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyspark.llm.turns import LAST_BLOCK, digest_in_order, assign_turn_positions

WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
FAULT_TYPES = ("blank", "duplicate", "truncated")
INPUT_COLUMNS = ("conv_id", "turn", "role", "text")
ADDED_COLUMNS = ("step", "fault", "edit", "cost", "new_turn", "new_role")

# LR(0) parse table over role initials for the grammar: dialogue -> u a | s u a | dialogue u a.
# Each reduction is stored as the length of its rule.
SHIFTS = {
    0: {"s": 1, "u": 2, "dialogue": 3},
    1: {"u": 4},
    2: {"a": 5},
    3: {"u": 7},
    4: {"a": 6},
    7: {"a": 8},
}
REDUCTIONS = {5: 2, 6: 3, 8: 3}
ACCEPTING_STATES = (0, 3)


class EditCosts(NamedTuple):
    """Cost of each edit, and the penalty for retaining a truncated row. A Keep edit costs 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Stack(NamedTuple):
    state: int
    below: "Stack | None"


class Head(NamedTuple):
    """A head of the graph-structured stack, with the minimum-cost path that reaches it.

    Its audit is the audit of its predecessor, ``earlier``, followed by ``move``. ``rank`` is the
    predecessor's rank among the previous step's heads, so audits of any length can be compared in
    constant time.
    """

    cost: int
    rank: int
    move: tuple
    stack: Stack
    earlier: "Head | None"


Move = tuple[int, tuple, Stack]


def shift(stack: Stack, symbol: str) -> Stack:
    """Shift ``symbol``, which the current state must allow, and reduce if it completes a rule."""
    stack = Stack(SHIFTS[stack.state][symbol], stack)
    if stack.state not in REDUCTIONS:
        return stack
    for _ in range(REDUCTIONS[stack.state]):
        stack = stack.below
    return shift(stack, "dialogue")


def expected_role(stack: Stack) -> str:
    """Return the next expected role: ``u`` for user or ``a`` for assistant."""
    return "u" if "u" in SHIFTS[stack.state] else "a"


def iter_insertions(stack: Stack) -> Iterator[tuple[str, Stack]]:
    """Yield (inserted roles, stack) for each state reachable by inserting zero or more turns."""
    roles, seen = "", set()
    while stack.state not in seen:
        seen.add(stack.state)
        yield roles, stack
        roles = roles + expected_role(stack)
        stack = shift(stack, expected_role(stack))


# Each state reachable between rows has exactly one possible stack, so merging by state is lossless.
INITIAL_STACK = Stack(0, None)
STACKS_BY_STATE = {
    stack.state: stack
    for start in (INITIAL_STACK, shift(INITIAL_STACK, "s"))
    for _, stack in iter_insertions(start)
}
CLOSING_ROLES = {
    state: next(
        roles
        for roles, end_stack in iter_insertions(stack)
        if end_stack.state in ACCEPTING_STATES
    )
    for state, stack in STACKS_BY_STATE.items()
}


def row_moves(letter: str, costs: EditCosts, stack: Stack) -> Iterator[Move]:
    """Yield each move that consumes a row, as (cost, (edits, roles), resulting stack).

    ``letter`` is the row's role initial, uppercased if the row is truncated. Insertions before a
    deleted row are skipped, since inserting after it costs the same and gives a smaller audit.
    """
    yield costs.delete, ("D", ""), stack
    for inserted, next_stack in iter_insertions(stack):
        can_shift = letter.lower() in SHIFTS[next_stack.state]
        cost = costs.insert * len(inserted) + costs.truncated * letter.isupper()
        if can_shift:
            move = ("I" * len(inserted) + "K", inserted + letter.lower())
            yield cost, move, shift(next_stack, letter.lower())
        if letter.lower() != (role := expected_role(next_stack)):
            move = ("I" * len(inserted) + "R", inserted + role)
            yield cost + costs.rerole, move, shift(next_stack, role)


def parse(
    entry_state: int, steps: Iterable[Callable[[Stack], Iterable[Move]]]
) -> list[Head]:
    """Fork the stack on each step's moves; return the best head per final state, in audit order."""
    heads = [Head(0, 0, (), STACKS_BY_STATE[entry_state], None)]
    for get_moves in steps:
        best_heads = {}
        for rank, head in enumerate(heads):
            for cost, move, stack in get_moves(head.stack):
                candidate = Head(head.cost + cost, rank, move, stack, head)
                if (
                    stack.state not in best_heads
                    or candidate[:3] < best_heads[stack.state][:3]
                ):
                    best_heads[stack.state] = candidate
        heads = sorted(best_heads.values(), key=lambda head: (head.rank, head.move))
    return heads


def backtrack_moves(head: Head) -> list[tuple]:
    moves = []
    while head.earlier:
        moves.append(head.move)
        head = head.earlier
    return moves[::-1]


def parse_block(letters: str, entry_state: int, costs: EditCosts) -> list[Head]:
    return parse(
        entry_state, (functools.partial(row_moves, letter, costs) for letter in letters)
    )


def block_crossings(letters: str, costs: EditCosts) -> str:
    """Return a block's state transitions as JSON.

    Each entry state maps to a list of (exit state, cost, turn count), in audit order.
    """
    transitions = {
        entry_state: [
            (
                head.stack.state,
                head.cost,
                sum(len(roles) for _, roles in backtrack_moves(head)),
            )
            for head in parse_block(letters, entry_state, costs)
        ]
        for entry_state in STACKS_BY_STATE
    }
    return json.dumps(transitions, separators=(",", ":"))


def cheapest_route(
    blocks: tuple[str, ...], costs: EditCosts
) -> list[tuple[int, int, int]]:
    """Return the minimum-cost path as (entry state, exit state, first new turn) per block.

    An extra final element represents the end of the conversation.
    """

    def iter_transition_moves(transitions: dict, stack: Stack) -> Iterator[Move]:
        for audit_rank, (state, cost, n_turns) in enumerate(
            transitions[str(stack.state)]
        ):
            yield cost, (audit_rank, state, n_turns), STACKS_BY_STATE[state]

    heads = parse(
        0,
        (
            functools.partial(iter_transition_moves, json.loads(block))
            for block in blocks
        ),
    )
    best = min(
        heads, key=lambda h: h.cost + costs.insert * len(CLOSING_ROLES[h.stack.state])
    )
    path, entry_state, first_turn = [], 0, 0
    for _, exit_state, n_turns in backtrack_moves(best):
        path.append((entry_state, exit_state, first_turn))
        entry_state = exit_state
        first_turn = first_turn + n_turns
    return [*path, (entry_state, entry_state, first_turn)]


def block_moves(
    letters: str, before: int, after: int, costs: EditCosts
) -> list[tuple[str, str, int]]:
    """Return (edits, roles, turn offset in block) per row, from state ``before`` to ``after``."""
    (head,) = [
        head
        for head in parse_block(letters, before, costs)
        if head.stack.state == after
    ]
    moves, n_turns = [], 0
    for edits, roles in backtrack_moves(head):
        moves.append((edits, roles, n_turns))
        n_turns += len(roles)
    return moves


def make_deduplicating_udf(
    func: Callable, costs: EditCosts, return_type: pa.DataType
) -> Callable:
    """Create an Arrow UDF that calls ``func`` once per distinct row in each batch."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(*columns: pa.Array) -> pa.Array:
        values = [
            [tuple(x) if isinstance(x, list) else x for x in c.to_pylist()]
            for c in columns
        ]
        index_by_row = {}
        indices = [
            index_by_row.setdefault(row, len(index_by_row)) for row in zip(*values)
        ]
        return pa.array([func(*row, costs) for row in index_by_row], return_type).take(
            indices
        )

    return apply


def encode_role(role: Column) -> Column:
    """Return the role's first letter if it is s, u or a, and x otherwise."""
    initial = F.substring(role, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("x")


def plan_edits(turns_df: DataFrame, costs: EditCosts) -> tuple[DataFrame, DataFrame]:
    """Parse the deduplicated, non-blank rows, and return per-block moves and the final states."""
    segment_type = pa.struct(
        {"before": pa.int32(), "after": pa.int32(), "first_turn": pa.int64()}
    )
    move_type = pa.struct(
        {"edits": pa.string(), "roles": pa.string(), "offset": pa.int64()}
    )
    transitions_udf = make_deduplicating_udf(block_crossings, costs, pa.string())
    path_udf = make_deduplicating_udf(cheapest_route, costs, pa.list_(segment_type))
    moves_udf = make_deduplicating_udf(block_moves, costs, pa.list_(move_type))

    # Blank and duplicate rows are always deleted and cannot affect the parse, so only the first row
    # per role and text is parsed. Partial aggregation combines duplicates before the shuffle.
    initial = encode_role(F.col("role"))
    letter = (
        F.when(F.col("is_truncated"), F.upper(initial))
        .otherwise(initial)
        .alias("letter")
    )
    blocks_df = (
        turns_df.where(~F.col("is_blank"))
        .groupBy("conv", "role", "text_digest")
        .agg(F.min(F.struct("block", "place", letter)).alias("first"))
        .groupBy("conv", F.col("first.block").alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("first.place", "first.letter"))).alias(
                "rows"
            )
        )
        .select("conv", "block", F.col("rows.place").alias("places"), "rows.letter")
        .select("conv", "block", "places", F.array_join("letter", "").alias("letters"))
        .checkpoint()
    )
    path = path_udf("blocks.crossings").alias("leg")
    segments_df = (
        blocks_df.withColumn("crossings", transitions_udf("letters"))
        .groupBy("conv")
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "crossings"))).alias("blocks")
        )
        .select("conv", F.array_append("blocks.block", LAST_BLOCK).alias("block"), path)
        .select("conv", F.inline(F.arrays_zip("block", "leg")))
        .select("conv", "block", "leg.*")
        .checkpoint()
    )
    moves = moves_udf("letters", "before", "after")
    plans_df = blocks_df.join(segments_df, ["conv", "block"]).withColumn("moves", moves)
    plans_df = plans_df.select(
        "conv", "block", "places", "first_turn", "moves"
    ).checkpoint()
    return plans_df, segments_df.where(F.col("block") == LAST_BLOCK)


def repair_turns(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits that make each conversation well-formed, one row per edit.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``. A conversation's rows are
    ordered by turn, role and text, nulls first. Each input row is returned once, with:

    - ``fault``, the first that applies, or null: ``blank`` if the text is null or only whitespace,
      ``duplicate`` if an earlier row has the same role and text, ``truncated`` if its last
      non-whitespace character is not one of ``.!?``. Blank and duplicate rows are always deleted.
    - ``edit``, which is K, R or D, and its ``cost``. Ties between equal-cost repairs go to the
      lexicographically smallest edit string.
    - ``new_turn``, consecutive from 0, and ``new_role``; both are null if the row is deleted.
    - ``step``, the sort key for edits within a conversation.

    Inserted turns are additional rows with edit I, empty text, and nulls in the other input
    columns. Roles are matched by first letter, so a null or unknown role is changed or deleted.
    Rows with a null ``conv_id`` form one conversation. Among identical rows, one counts as the
    first and the rest are duplicates. Texts of any length are read in full and shuffled once, or
    twice in a conversation with very many tied rows. Empty input returns no rows. Other columns
    pass through unless their names collide with an added column.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(f"every edit must cost at least 1, got {costs}")
    extra_cols = [
        name
        for name in turns.columns
        if name.lower() not in INPUT_COLUMNS + ADDED_COLUMNS
    ]
    extra_aliases = [f"extra_{i}" for i in range(len(extra_cols))]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in extra_cols]
    trimmed_text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITESPACE))
    # Wrap the id in a struct to get a null-safe join key.
    prepared_df = (
        turns.select(F.struct("conv_id"), "turn", "role", "text", *quoted_cols)
        .toDF("conv", "turn", "role", "text", *extra_aliases)
        .withColumn("text_digest", F.unhex(F.sha2("text", 256)))
        .withColumn("last", F.right(trimmed_text, F.lit(1)))
    )
    flagged_df = assign_turn_positions(prepared_df, "conv").withColumns(
        {
            "is_blank": F.col("last") == "",
            "is_truncated": ~F.col("last").isin(*SENTENCE_ENDS),
        }
    )
    plans_df, final_states_df = plan_edits(flagged_df, costs)

    move_position = F.array_position("places", F.col("place")).cast("int")
    fault = (
        F.when(F.col("is_blank"), "blank")
        .when(F.col("move").isNull(), "duplicate")
        .when(F.col("is_truncated"), "truncated")
    )
    row_edits_df = (
        flagged_df.join(plans_df, ["conv", "block"], "left")
        .withColumn("move", F.get("moves", move_position - 1))
        .select(
            *[
                "conv",
                "block",
                "place",
                "turn",
                "role",
                "text",
                *extra_aliases,
                fault.alias("fault"),
            ],
            F.coalesce("move.edits", F.lit("D")).alias("edits"),
            F.col("move.roles").alias("roles"),
            (F.col("first_turn") + F.col("move.offset")).alias("first_turn"),
        )
    )
    closing_roles = F.create_map(
        *[F.lit(x) for pair in CLOSING_ROLES.items() for x in pair]
    )
    closing_edits_df = (
        final_states_df.withColumn("roles", closing_roles[F.col("before")])
        .where(F.col("roles") != "")
        .select("conv", "block", "first_turn", "roles", F.lit(1).alias("place"))
        .withColumn("edits", F.repeat(F.lit("I"), F.length("roles")))
    )

    edit, index = F.col("edit"), F.col("index")
    is_original = edit != "I"
    is_retained = edit != "D"
    is_user = F.substr("roles", index + 1, F.lit(1)) == "u"
    assigned_role = F.when(is_user, "user").otherwise("assistant")
    penalty = F.when(F.col("fault") == "truncated", costs.truncated).otherwise(0)
    cost = F.when(~is_retained, costs.delete).when(~is_original, costs.insert)
    return (
        row_edits_df.unionByName(closing_edits_df, allowMissingColumns=True)
        .select("*", F.posexplode(F.split("edits", "")).alias("index", "edit"))
        .select(
            "conv.conv_id",
            *[F.when(is_original, F.col(name)) for name in ("turn", "role")],
            F.when(is_original, F.col("text")).otherwise(""),
            *[F.when(is_original, F.col(name)) for name in extra_aliases],
            F.struct("block", "place", index),
            F.when(is_original, F.col("fault")),
            edit,
            cost.otherwise(
                F.when(edit == "R", costs.rerole).otherwise(0) + penalty
            ).cast("long"),
            F.when(is_retained, F.col("first_turn") + index),
            F.when(edit == "K", F.col("role")).when(is_retained, assigned_role),
        )
        .toDF(*INPUT_COLUMNS, *extra_cols, *ADDED_COLUMNS)
    )


def apply_repairs(edits_df: DataFrame) -> DataFrame:
    """Apply the edits from ``repair_turns``, and return the turns with their original columns."""
    return (
        edits_df.where(F.col("edit") != "D")
        .withColumns({"turn": F.col("new_turn"), "role": F.col("new_role")})
        .drop(*ADDED_COLUMNS)
    )


def summarize_repairs(edits_df: DataFrame) -> DataFrame:
    """Aggregate the result of ``repair_turns`` into one summary row per conversation.

    ``gaps`` counts missing turn numbers between the first and last, or is null on 64-bit overflow.
    ``blank``, ``duplicate`` and ``truncated`` count faults, and ``illegal`` counts invalid role
    transitions between adjacent rows. ``cost`` is the total cost, ``audit`` is the edit string, and
    ``repaired_sha256`` is the digest of the repaired turns, one ``role:text`` per line.
    """
    edits_df = edits_df.select(
        F.struct("conv_id").alias("conv"), "turn", "role", "text", *ADDED_COLUMNS
    )
    initial = F.when(F.col("edit") != "I", encode_role(F.col("role"))).alias("initial")
    sorted_edits = F.sort_array(F.collect_list(F.struct("step", "edit", initial)))
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "audit", "initials")))
    turn_span = F.try_subtract(F.max("highest"), F.min("lowest"))
    # Only a block's minimum and maximum turn numbers can also appear in other blocks.
    boundary_turns = F.array_union(F.collect_set("lowest"), F.collect_set("highest"))
    n_turns = F.sum("n_inner_turns") + F.size(boundary_turns)
    n_valid_transitions = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    counts_df = (
        edits_df.groupBy("conv", F.col("step.block").alias("block"))
        .agg(
            F.min("turn").cast("long").alias("lowest"),
            F.max("turn").cast("long").alias("highest"),
            F.greatest(F.size(F.collect_set("turn")) - 2, F.lit(0)).alias(
                "n_inner_turns"
            ),
            *[
                F.count_if(F.col("fault") == fault).alias(fault)
                for fault in FAULT_TYPES
            ],
            F.sum("cost").alias("cost"),
            F.array_join(sorted_edits["edit"], "").alias("audit"),
            F.array_join(sorted_edits["initial"], "").alias("initials"),
        )
        .groupBy("conv")
        .agg(
            F.when(n_turns > 0, turn_span - (n_turns - 1)).otherwise(0).alias("gaps"),
            *[F.sum(name).alias(name) for name in (*FAULT_TYPES, "cost")],
            *[
                F.array_join(sorted_blocks[name], "").alias(name)
                for name in ("audit", "initials")
            ],
        )
        .withColumn(
            "illegal", (F.length("initials") - 1 - n_valid_transitions).cast("long")
        )
    )
    line = F.concat("new_role", F.lit(":"), "text")
    digests_df = digest_in_order(
        edits_df.where(F.col("edit") != "D"), "conv", "step", line, "\n", "sha"
    )
    return counts_df.join(digests_df, "conv", "left").select(
        *["conv.conv_id", "gaps", *FAULT_TYPES, "illegal", "cost", "audit"],
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Repair the structure of conversations."
    )
    parser.add_argument(
        "conversations", help="Parquet table of conv_id, turn, role and text"
    )
    parser.add_argument(
        "output", help="new folder for the tables edits, repaired and report"
    )
    for name, cost in EditCosts()._asdict().items():
        parser.add_argument(f"--{name}-cost", dest=name, type=int, default=cost)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("conversation repair").getOrCreate()
    costs = EditCosts(*[getattr(args, name) for name in EditCosts._fields])
    edits_df = repair_turns(spark.read.parquet(args.conversations), costs)
    edits_df.write.parquet(f"{args.output}/edits")
    edits_df = spark.read.parquet(f"{args.output}/edits")
    apply_repairs(edits_df).write.parquet(f"{args.output}/repaired")
    summarize_repairs(edits_df).write.parquet(f"{args.output}/report")


if __name__ == "__main__":
    main()
