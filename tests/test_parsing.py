"""Fuzz tests for the line parsers, using Python's integer parsing as the reference."""

import random
import re

from pyspark.sql import functions as F

from tallyspark.functions.parsing import parse_edge, parse_item
from tests.tables import MAX_LONG, MIN_LONG

FUZZ_FRAGMENTS = [
    *"0017 \t+-,,.e_\x00\x0b\x1f\x7f\x85\xa0",
    *["\N{FULLWIDTH DIGIT ONE}", str(MAX_LONG), str(MAX_LONG + 1), str(MAX_LONG // 10)],
]


def parse_long(field):
    is_valid = re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", field)
    return int(field) if is_valid and MIN_LONG <= int(field) <= MAX_LONG else None


def test_parsers_match_reference_on_fuzzed_lines(spark):
    rng = random.Random(11)
    fields = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(0, 4))) for _ in range(20_000)
    ]
    lines = fields + [f"{a},{b}" for a, b in zip(fields, fields[1:])]
    line_col = F.col("line")
    lines_df = spark.createDataFrame([(text,) for text in lines], "line string")
    parsed = lines_df.select(
        line_col, parse_item(line_col), parse_edge(line_col)
    ).collect()

    assert sum(row.u is not None for row in parsed) > 100
    for text, item, *edge in parsed:
        vertices = [parse_long(field) for field in text.split(",")]
        assert item == parse_long(text)
        assert edge == (
            vertices if len(vertices) == 2 and None not in vertices else [None, None]
        )
