"""Test conversation repair against an exhaustive search over all possible edits."""

import functools
import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import turns as turn_blocks
from tallyspark.llm.conversation_repair import (
    ADDED_COLUMNS,
    EditCosts,
    repair_turns,
    apply_repairs,
    summarize_repairs,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        stripped = (text or "").rstrip(" \t\n\x0b\x0c\r")
        if not stripped:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_optimal_repair(rows, faults, costs):
    """Find the minimum-cost repair by exhaustive search, validating roles only with a regex."""

    @functools.cache
    def search(index, initials):
        if not re.fullmatch("s?(ua)*u?", initials) or len(initials) > 2 * len(rows) + 3:
            return None
        edits = [("I", costs.insert, 0, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            _, role, text = rows[index]
            edits.append(("D", costs.delete, 1, None, None))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated if faults[index] else 0
                edits += [("K", penalty, 1, role, text)] if role else []
                edits += [
                    ("R", penalty + costs.rerole, 1, r, text)
                    for r in ("user", "assistant")
                ]
        is_done = index == len(rows) and re.fullmatch("(s?(ua)+)?", initials)
        candidates = [(0, "", ())] if is_done else []
        for edit, cost, n_consumed, role, text in edits:
            if suffix := search(index + n_consumed, initials + (role or "")[:1]):
                line = () if edit == "D" else (f"{role}:{text}",)
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], line + suffix[2])
                )
        return min(candidates, default=None)

    return search(0, "")


def compute_expected_summaries(input_rows, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, *row in input_rows:
        conversations[conv_id].append(row)
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: [(value is not None, value) for value in row])
        faults, turns = list(detect_faults(rows)), {row[0] for row in rows} - {None}
        initials = [(row[1] or "")[:1] for row in rows]
        cost, audit, lines = find_optimal_repair(rows, faults, costs)
        yield (
            conv_id,
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[faults.count(fault) for fault in ("blank", "duplicate", "truncated")],
            sum(
                a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )


def generate_edge_case_conversations(seed):
    """Return synthetic chat turns with nulls, ties, duplicates, gaps and every fault type."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "",
        None,
        "User",
        "sage",
    ]
    endings = [".", "!", "? \n", ".", ".", "", ".\xa0", " \U0001f600"]
    rows = []
    for conv_id in [None, *range(-5, 400)]:
        for turn in range(rng.randint(1, 9)):
            text = f"t{rng.randint(0, 9)}{rng.choice(endings)}"
            text = rng.choice([text] * 12 + [None, "", " \t\x0b"])
            turn = rng.choice([turn] * 8 + [None, 0, -7, 3 * turn])
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "block_bits, costs",
    [
        (8, EditCosts()),
        (1, EditCosts()),
        (2, EditCosts(9, 7, 1, 0)),
        (1, EditCosts(2, 2, 2, 1)),
    ],
)
def test_repairs_are_optimal_for_any_block_size(spark, monkeypatch, block_bits, costs):
    monkeypatch.setattr(turn_blocks, "BLOCK_BITS", block_bits)
    rows = generate_edge_case_conversations(block_bits)
    summaries = summarize_repairs(
        repair_turns(spark.createDataFrame(rows, SCHEMA), costs)
    )
    actual = {row.conv_id: tuple(row) for row in summaries.collect()}
    assert actual == {row[0]: row for row in compute_expected_summaries(rows, costs)}


def test_repaired_conversations_are_well_formed(spark):
    turns = spark.createDataFrame(generate_edge_case_conversations(0), SCHEMA)
    repaired = apply_repairs(repair_turns(turns, EditCosts(insert=1)))
    assert repaired.columns == turns.columns
    conversations = defaultdict(list)
    for row in repaired.orderBy("turn").collect():
        conversations[row.conv_id].append(row)
    for rows in conversations.values():
        assert [row.turn for row in rows] == list(range(len(rows)))
        assert re.fullmatch("s?(ua)+", "".join(row.role[0] for row in rows))
    assert any(row.text == "" for rows in conversations.values() for row in rows)


def test_expected_edits_and_summary_with_very_long_text(spark):
    # These chat turns are synthetic test data.
    long_text = "word " * 600_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", long_text),
        (1, 2, "user", " "),
    ]
    rows += [
        (1, 4, "assistant", "Yes."),
        (1, 5, "user", "And then"),
        (1, 6, "assistant", "Yes."),
    ]
    edits = repair_turns(spark.createDataFrame(rows, SCHEMA))
    actual = (
        edits.orderBy("step").select("edit", "fault", "new_turn", "new_role").collect()
    )
    assert actual == [
        ("K", None, 0, "system"),
        ("R", None, 1, "user"),
        ("D", "blank", None, None),
        ("K", None, 2, "assistant"),
        ("D", "truncated", None, None),
        ("D", "duplicate", None, None),
    ]
    digest = hashlib.sha256(
        f"system:Be brief.\nuser:{long_text}\nassistant:Yes.".encode()
    )
    assert summarize_repairs(edits).first() == (
        1,
        1,
        1,
        1,
        1,
        1,
        7,
        "KRDKDD",
        digest.hexdigest(),
    )


def test_large_conversation_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic turns alternate roles, but every 1,000th assistant turn is mislabeled as user.
    turn = F.col("id")
    role = F.when((turn % 2 == 0) | (turn % 2000 == 1001), "user").otherwise(
        "assistant"
    )
    turns = session.range(40_000).select(
        F.lit(7), turn, role, F.format_string("%d.", turn)
    )
    edits = repair_turns(turns.toDF("conv_id", "turn", "role", "text"))
    (summary,) = summarize_repairs(edits).collect()
    assert summary.audit == "".join(
        "R" if n % 2000 == 1001 else "K" for n in range(40_000)
    )
    assert edits.filter(F.col("turn") != F.col("new_turn")).isEmpty()
    partition_sizes = edits.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 40_000 / 4


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_splitting_ties_across_blocks_preserves_order(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(turn_blocks, "BLOCK_BITS", 1)
    monkeypatch.setattr(turn_blocks, "MAX_ROWS_PER_TURN", 1)
    monkeypatch.setattr(turn_blocks, "MAX_BROADCAST_TIES", max_broadcast)
    rows = generate_edge_case_conversations(3)
    summaries = summarize_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA)))
    actual = {row.conv_id: tuple(row) for row in summaries.collect()}
    assert actual == {row[0]: row for row in compute_expected_summaries(rows)}


def test_large_conversation_with_skewed_turn_numbers_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic turns: 20,000 copies of one question with a null turn, then 20,000 distinct answers.
    row_id = F.col("id")
    question = F.struct(F.lit(None).cast("long"), F.lit("user"), F.lit("Why?"))
    answer = F.struct(
        F.lit(3).cast("long"), F.lit("assistant"), F.format_string("%05d.", row_id)
    )
    row = F.when(row_id % 2 == 0, question).otherwise(answer).alias("row")
    turns = (
        session.range(40_000).select(F.lit(7).alias("id"), row).select("id", "row.*")
    )
    edits = repair_turns(turns.toDF("conv_id", "turn", "role", "text"))
    (summary,) = summarize_repairs(edits).collect()
    assert (summary.gaps, summary.duplicate) == (0, 19_999)
    assert summary.audit == "K" + "D" * 19_999 + "DK" + "RK" * 9_999
    texts = [row.text for row in edits.filter("turn = 3").orderBy("step").collect()]
    assert texts == sorted(texts)
    partition_sizes = edits.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 40_000 / 4


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert summarize_repairs(repair_turns(empty_df)).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        repair_turns(empty_df, EditCosts(insert=0))


def test_extra_columns_pass_through(spark, assert_columns_pass_through):
    # These chat turns are synthetic test data.
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (2, 0, "tool", "")]
    assert_columns_pass_through(
        repair_turns, spark.createDataFrame(rows, SCHEMA), ADDED_COLUMNS
    )
