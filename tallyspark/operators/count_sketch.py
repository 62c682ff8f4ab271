"""Count sketches as DataFrames of ``sketch_row``, ``bucket`` and ``counter``.

In each sketch row, an item hashes to one bucket and one sign, and every occurrence adds that sign
to the bucket's counter. The median over rows of sign times counter estimates the item's
frequency, and the median of the rows' sums of squares estimates the second frequency moment. A
cell that is missing from the DataFrame is 0. See Charikar, Chen and Farach-Colton, "Finding
frequent items in data streams" (2002).

Sketches are linear: the element-wise sum of two sketches is the sketch of their combined inputs.
Each task therefore sketches its own partition and shuffles at most depth x width counters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Modulus and coefficient names of the polynomial hashes: a and b for the bucket, then s3 to s0 for
# the sign, highest degree first.
HASH_PRIME = 2**31 - 1
COEFFICIENTS = ("a", "b", "s3", "s2", "s1", "s0")

MAX_DEPTH = 1_000
MAX_BROADCAST_CELLS = 2_000_000


@dataclass(frozen=True)
class SeededHashes:
    """Seeded pseudorandom hash functions for items of any type."""

    depth: int
    width: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.depth < 1 or self.width < 1:
            raise ValueError("a sketch's depth and width must be at least 1")

    @property
    def rows(self) -> list[dict[str, int]]:
        return [{"sketch_row": i} for i in range(self.depth)]

    def bucket_and_sign(self, item: Column, row: dict) -> tuple[Column, Column]:
        """Split one 64-bit hash into a bucket (upper 63 bits) and a sign (lowest bit)."""
        bits = F.xxhash64(F.lit(self.seed), F.lit(row["sketch_row"]).cast("long"), item)
        return F.pmod(F.shiftright(bits, 1), self.width), 1 - 2 * bits.bitwiseAND(1)


@dataclass(frozen=True)
class PolynomialHashes:
    """Polynomial hashes for integers, with explicit coefficients for cross-system reproduction."""

    rows: list[dict[str, int]]
    width: int

    def __post_init__(self) -> None:
        if not 1 <= len(self.rows) <= MAX_DEPTH or self.width < 1:
            raise ValueError(
                f"a sketch needs 1 to {MAX_DEPTH} rows and a width of at least 1"
            )

    @classmethod
    def from_table(cls, coefficients: DataFrame, width: int) -> "PolynomialHashes":
        """Load the hashes from a table with ``sketch_row`` and the ``COEFFICIENTS`` columns."""
        reduced = [F.pmod(name, HASH_PRIME).alias(name) for name in COEFFICIENTS]
        rows = coefficients.select("sketch_row", *reduced).take(MAX_DEPTH + 1)
        return cls([row.asDict() for row in sorted(rows)], width)

    def bucket_and_sign(self, item: Column, row: dict) -> tuple[Column, Column]:
        """Evaluate both polynomials, applying the modulus at each step to avoid 64-bit overflow."""
        x = F.pmod(item.cast("long"), HASH_PRIME)
        cubic = row["s3"]
        for name in ("s2", "s1", "s0"):
            cubic = (x * cubic + row[name]) % HASH_PRIME
        return (x * row["a"] + row["b"]) % HASH_PRIME % self.width, 1 - 2 * (cubic % 2)


Hashes = SeededHashes | PolynomialHashes


def add_sketch_coordinates(items: DataFrame, hashes: Hashes) -> DataFrame:
    """Explode each row per ``sketch_row``, adding the ``bucket`` and ``sign`` of its ``item``."""
    names = list(hashes.rows[0])
    hash_rows = F.arrays_zip(
        *[
            F.lit([row[name] for row in hashes.rows]).cast("array<long>")
            for name in names
        ]
    )
    bucket, sign = hashes.bucket_and_sign(
        F.col("item"), {name: F.col(name) for name in names}
    )
    return items.select("*", F.inline(hash_rows).alias(*names)).select(
        *items.columns,
        "sketch_row",
        bucket.cast("int").alias("bucket"),
        sign.cast("int").alias("sign"),
    )


def build_sketch(
    items: DataFrame, hashes: Hashes, keys: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Sketch the non-null ``item`` values of a batch or streaming DataFrame, grouped by ``keys``.

    Each row counts as ``weight`` occurrences, which may be negative. Each cell has a ``counter``
    and ``n_items``, the same sum without the hash signs. Summing ``n_items`` over one sketch row
    gives the total input weight.
    """
    return (
        add_sketch_coordinates(items.filter(F.col("item").isNotNull()), hashes)
        .groupBy(*keys, "sketch_row", "bucket")
        .agg(
            F.sum(F.col("sign") * weight).alias("counter"),
            F.sum(F.lit(weight)).alias("n_items"),
        )
    )


def add_frequency_estimates(
    items: DataFrame, sketch: DataFrame, hashes: Hashes
) -> DataFrame:
    """Add ``est_freq``, the estimated frequency of ``item``, to a DataFrame of any size.

    Each sketch row is joined as a separate lookup table, giving one estimate column per sketch row
    without exploding or shuffling ``items``. ``sketch`` is read once per sketch row, so it should
    be materialized or checkpointed.
    """
    depth = len(hashes.rows)
    estimate_cols = [f"vote_{i}" for i in range(depth)]
    estimates = items
    for estimate_col, row in zip(estimate_cols, hashes.rows):
        bucket, sign = hashes.bucket_and_sign(F.col("item"), row)
        counters = sketch.filter(F.col("sketch_row") == row["sketch_row"])
        if depth * hashes.width <= MAX_BROADCAST_CELLS:
            counters = F.broadcast(counters)
        estimates = (
            estimates.withColumn("bucket", bucket)
            .join(counters.select("bucket", "counter"), "bucket", "left")
            .select(
                *estimates.columns, (sign * F.zeroifnull("counter")).alias(estimate_col)
            )
        )
    sorted_estimates = F.sort_array(F.array(*estimate_cols))
    median = (sorted_estimates[(depth - 1) // 2] + sorted_estimates[depth // 2]) / 2
    return estimates.select(*items.columns, median.alias("est_freq"))


def sketched_second_moment(sketch: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys``, ``n_items`` and ``f2_estimate``, the estimated sum(freq^2) / n_items^2."""
    n_items = F.max("n_items")
    return (
        sketch.groupBy(*keys, "sketch_row")
        .agg(
            F.sum(F.pow("counter", 2)).alias("squares"),
            F.sum("n_items").alias("n_items"),
        )
        .groupBy(*keys)
        .agg(
            F.zeroifnull(n_items).alias("n_items"),
            F.try_divide(F.median("squares"), F.pow(n_items, 2)).alias("f2_estimate"),
        )
    )
