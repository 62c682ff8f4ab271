"""Test the prefix trie against a reference built from fully materialized conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import prefix_trie
from tallyspark.llm import turns as turn_blocks
from tallyspark.llm.prefix_trie import build_prefix_trie, describe_nodes
from tests.llm.conftest import CLASHING_NAMES

SCHEMA = "conv_id long, turn long, role string, text string"
FORK_SCHEMA = "conv_id long, base_id long, n_shared int"


def expand_forks(rows, forks):
    conv_turns, conv_forks = defaultdict(list), defaultdict(list)
    for conv_id, turn, role, text in rows:
        conv_turns[conv_id].append((turn is not None, turn, role or "", text or ""))
    conv_turns = {
        key: [row[2:] for row in sorted(turns)] for key, turns in conv_turns.items()
    }
    conv_turns.pop(None, None)
    for conv_id, base_id, n_shared in forks:
        conv_forks[conv_id].append(
            (base_id is not None, base_id, max(n_shared or 0, 0))
        )
    conversations = {}
    for conv_id in {*conv_turns, *conv_forks} - {None}:
        _, base_id, n = min(conv_forks[conv_id], default=(False, None, 0))
        conversations[conv_id] = (
            *conv_turns.get(base_id, [])[:n],
            *conv_turns.get(conv_id, [])[n:],
        )
    return conversations


def compute_expected_nodes(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        yield (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            sum(child_counts[other] == 0 for other in subtree),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in subtree if x),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def generate_edge_case_tables():
    """Generate synthetic chat turns with nulls, ties and duplicates, plus edge-case forks."""
    rng, rows, forks = random.Random(5), [], []
    contents = [
        ("user", "hi"),
        ("user", "ho"),
        ("use", "rhi"),
        (None, "\xe9\U0001f600"),
    ]
    contents += [("user", "hi"), ("", None)]
    for conv_id in [None, -(2**63), 2**63 - 1, *range(-10, 110)]:
        for turn in range(rng.randint(0, 7)):
            turn = rng.choice([turn] * 8 + [None, 0, -9, 5 * turn])
            rows += [(conv_id, turn, *rng.choice(contents))] * rng.choice([1] * 9 + [2])
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            base_id = rng.choice([0, 0, 1, 2, 3, conv_id, 999, None])
            forks.append(
                (conv_id, base_id, rng.choice([*range(9), -1, None, 2**31 - 1]))
            )
    return rng.sample(rows, len(rows)), forks


def assert_trie_matches_expected(spark, rows, forks):
    forks_df = spark.createDataFrame(forks, FORK_SCHEMA) if forks else None
    trie = build_prefix_trie(spark.createDataFrame(rows, SCHEMA), forks_df)
    expected = compute_expected_nodes(expand_forks(rows, forks))
    assert sorted(describe_nodes(trie).collect()) == sorted(expected)
    return trie


def test_forks_are_resolved_and_nodes_reference_their_turns(spark):
    rows, forks = generate_edge_case_tables()
    trie = assert_trie_matches_expected(spark, rows, forks)
    conversations = expand_forks(rows, forks)
    for node in trie.nodes.join(trie.turns, "turn_ref").collect():
        assert conversations[node.conv_id][node.depth - 1] == (node.role, node.text)
    assert sorted(row.conv_id for row in trie.ends.collect()) == sorted(conversations)


def test_code_paths_for_large_conversations_and_groups(spark, monkeypatch, tiny_limits):
    monkeypatch.setattr(turn_blocks, "BLOCK_BITS", 1)
    monkeypatch.setattr(prefix_trie, "MEMBER_BLOCK_BITS", 2)
    monkeypatch.setattr(turn_blocks, "MAX_BROADCAST_TIES", 0)
    assert_trie_matches_expected(spark, *generate_edge_case_tables())


def test_preserves_order_of_tied_turns_split_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(turn_blocks, "BLOCK_BITS", 1)
    monkeypatch.setattr(turn_blocks, "MAX_ROWS_PER_TURN", 1)
    assert_trie_matches_expected(spark, *generate_edge_case_tables())


def test_detects_collisions_and_widens_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PRIME", 251)
    monkeypatch.setattr(prefix_trie, "N_LANES", 1)
    # Force a collision by generating more distinct first turns than possible fingerprints.
    rows = [
        (n, turn, "user", f"{n % 260}" * (1 - turn))
        for n in range(300)
        for turn in (0, 1)
    ]
    trie = assert_trie_matches_expected(spark, rows, [])
    assert len(trie.ends.first().node) > 2


def test_distinguishes_long_texts_by_suffix_and_ignores_extra_columns(spark):
    # These chat turns are synthetic test data.
    rows = [(n, 0, "user", "x" * 2_000_000 + suffix) for n, suffix in enumerate("aab")]
    names = [
        *CLASHING_NAMES,
        "turn_ref",
        "slot",
        "place",
        "prefix",
        "depth",
        "n_bytes",
        "base_id",
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(1) for name in names}
    )
    nodes = describe_nodes(build_prefix_trie(turns)).collect()
    assert sorted(nodes) == sorted(compute_expected_nodes(expand_forks(rows, [])))


@pytest.mark.parametrize("forks", [[], [(4, 9, 2)]])
def test_empty_table(spark, forks):
    assert_trie_matches_expected(spark, [], forks)
