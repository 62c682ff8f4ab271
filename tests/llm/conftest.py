"""Fixtures providing tokenizer files and small tables for the training-data jobs."""

import os
import random

import pytest
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """block bucket cohort cohorts count digest document ids item key_hash lines n_rows
node rest root row_hash row_id row_key salt sketch trigrams vector word words x odd.name""".split()


def generate_random_words(count, seed):
    """Return random, mostly unique words for building text without repeated passages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8))) for _ in range(count)
    ]


# Synthetic test data. The garbled strings are intentional.
EDGE_CASE_TEXTS = [
    *[None, "", " ", "\n\n", "one", " It's  two\tspaces,\r\n\n and 12345 more!  "],
    *["caf\xe9 café ́x \U0001f600 你好。 ΟΔΟΣ İ"],
    *["a\xa0 b  \nc\x85 d\x1c e\x00f ﻿g  h\x0b i", "I'll've  don't 'S"],
    *[
        "a  <|endoftext|> b<|endoftext|>\n<|startoftext|> c",
        "=" * 700 + " " * 300 + "ab" * 400,
    ],
]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(2)


@pytest.fixture
def assert_columns_pass_through():
    """Return a check that extra columns don't affect results and are kept unless overwritten."""

    def check(operator, df, added_cols):
        extra_cols = {name: F.lit(name) for name in [*CLASHING_NAMES, *added_cols]}
        wide_df = df.withColumns(
            extra_cols | {"tags": F.create_map(F.lit("k"), F.lit(1))}
        )
        baseline_df = operator(df)
        rows = operator(wide_df).collect()
        assert sorted(
            repr([row[name] for name in baseline_df.columns]) for row in rows
        ) == sorted(repr(list(row)) for row in baseline_df.collect())
        assert rows and all(row.tags == {"k": 1} for row in rows)
        assert all(row[name] == name for row in rows for name in CLASHING_NAMES)

    return check
