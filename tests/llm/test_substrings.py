"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import random
import re
from collections import Counter

import pytest

from tallyspark.llm import substrings
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_random_words
from tests.tables import assert_matches_sql


def split_words(text):
    return re.findall(substrings.WORD_PATTERN, text or "")


def deduplicate_brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, retained_words, len(words), len(removed_positions)


def assert_matches_brute_force(documents, rows, window):
    result = substrings.remove_repeated_passages(documents(rows), window).collect()
    actual = [
        (doc_id, tuple(split_words(text)), *counts) for doc_id, text, *counts in result
    ]
    assert Counter(actual) == Counter(deduplicate_brute_force(rows, window))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 3_000)


@pytest.mark.parametrize("window, alphabet", [(2, "abcdefghijklmnop"), (9, "ab")])
def test_handles_graphs_with_branches_and_cycles(
    documents, small_blocks, window, alphabet
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(80)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(documents, rows, window)


def test_handles_edge_cases_duplicates_and_overlapping_passages(
    documents, small_blocks
):
    words = generate_random_words(120, seed=1)
    parts = [
        words,
        words[:19],
        words[:20],
        words[30:70],
        words[50:100] + words[:25],
        ["a"] * 90,
    ]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, parts), "\n\t".join(words)]
    duplicate_text = " ".join(generate_random_words(40, seed=2))
    rows = [*enumerate(texts), (None, texts[-2]), (None, None)]
    rows += [(2**63 - 1, duplicate_text), *[(7, duplicate_text)] * 3]
    assert_matches_brute_force(documents, rows, 20)


def test_handles_long_text_and_high_frequency_passage(documents):
    long_doc = generate_random_words(200_000, seed=3)
    passage = generate_random_words(60, seed=4)
    rows = [
        (n, " ".join(generate_random_words(5, seed=10 + n) + passage))
        for n in range(300)
    ]
    assert_matches_brute_force(
        documents, [*rows, (-1, " ".join(long_doc + long_doc[-500:]))], 20
    )


def test_preserves_whitespace_in_retained_text(documents):
    rows = [(1, " a b c "), (2, "x,\n\na\tb  c  y\nz"), (3, "a b c"), (4, None)]
    result = substrings.remove_repeated_passages(documents(rows), window=3).orderBy(
        "doc_id"
    )
    assert [row.text for row in result.collect()] == [" a b c ", "x,\n\ny\nz", "", None]


def test_keeps_span_that_does_not_match_its_source(spark):
    blocks = spark.createDataFrame(
        [(("a b c a b d",), 1, 0, 0)],
        "document struct<text: string>, doc_id long, row_hash long, block long",
    )
    spans = spark.createDataFrame(
        [(0, 3, 2, 0, 0), (0, 4, 2, 0, 1)],
        "block long, start long, n_words long, source_block long, source_start long",
    )
    assert substrings.remove_verified_spans(blocks, spans).collect() == [
        ("a b c d", 6, 2)
    ]


def test_empty_table_and_extra_columns(documents, assert_columns_pass_through):
    assert substrings.remove_repeated_passages(documents([])).collect() == []
    docs = documents((n, " ".join(generate_random_words(30, seed=5))) for n in range(2))
    added_columns = ["n_words", "n_removed"]
    assert_columns_pass_through(
        substrings.remove_repeated_passages, docs, added_columns
    )


def test_report_matches_sql_and_shuffles_texts_once(spark, sample_dir):
    report = substrings.repeated_passage_report(spark, sample_dir)
    assert_matches_sql(report, substrings.repeated_passage_report, sample_dir)
    final_plan = (
        report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
