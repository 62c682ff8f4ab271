"""Patterns and parsers for the text formats of documents, edge files and item streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split on every space and line break, so consecutive spaces produce empty words. Tabs, case,
# punctuation and Unicode forms are not normalized.
WORD_SEPARATOR = r"\r\n|[ \r\n]"

# A cast alone is too lenient: it skips any control character around the digits.
INTEGER = r"[ \t]*[+-]?[0-9]+[ \t]*"


def parse_item(line: Column) -> Column:
    """Parse ``line`` as a 64-bit integer, returning null if it is malformed."""
    return F.when(line.rlike(rf"\A{INTEGER}\z"), line.try_cast("long"))


def parse_edge(line: Column) -> Column:
    """Parse a ``u,v`` line into columns ``u`` and ``v``, both null if it is malformed.

    A valid line is exactly two comma-separated 64-bit integers. The result is a generator
    expression, which prevents downstream filters on ``u`` and ``v`` from re-parsing the line.
    """
    u = F.substring_index(line, ",", 1).try_cast("long")
    v = F.substring_index(line, ",", -1).try_cast("long")
    is_valid = line.rlike(rf"\A{INTEGER},{INTEGER}\z") & u.isNotNull() & v.isNotNull()
    return F.inline(F.array(F.when(is_valid, F.struct(u.alias("u"), v.alias("v")))))
