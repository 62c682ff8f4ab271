"""Key salting for skewed joins.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a
shuffle. Our joins usually match rows to their own aggregate, where that does not apply.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 100_000


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``key_hash`` and ``n_salts`` for the most frequent keys, capped for broadcasting."""
    return (
        key_counts.filter(F.col("n_rows") > ROWS_PER_SALT)
        .select(F.xxhash64(*keys).alias("key_hash"), "n_rows")
        .orderBy(F.desc("n_rows"), "key_hash")
        .limit(MAX_HOT_KEYS)
        .groupBy("key_hash")
        .agg(F.ceil(F.max("n_rows") / ROWS_PER_SALT).alias("n_salts"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: str,
    strategy: str | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys``, spreading each hot key over several tasks.

    ``key_counts`` has the ``keys`` and ``n_rows``, the approximate row count per key in ``left``.
    A key gets one salt per ``ROWS_PER_SALT`` rows and its rows in ``right`` are replicated once per
    salt, so unskewed keys cost nothing extra. The counts only affect salting; the result equals
    that of an unsalted join. ``how`` may be any join type that drops unmatched right rows: inner,
    left, left_semi or left_anti. ``strategy`` is an optional join hint for the right side.

    Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys are broadcast. Any other key has less
    than ``1 / MAX_HOT_KEYS`` of the rows and is not salted.

    A row's salt is a hash of the ``salt_by`` columns (all by default), so partitioning is
    deterministic across task retries. Identical rows therefore share a partition, and heavily
    duplicated input should be deduplicated first.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = F.broadcast(find_hot_keys(key_counts, keys))
    n_salts = F.coalesce("n_salts", F.lit(1))
    row_hash = F.xxhash64(*(salt_by or left.columns))
    salted_left = (
        left.withColumn("key_hash", key_hash)
        .join(hot_keys, "key_hash", "left")
        .withColumn("salt", F.when(n_salts > 1, F.pmod(row_hash, n_salts)).otherwise(0))
        .drop("key_hash", "n_salts")
    )
    replicated_right = (
        right.withColumn("key_hash", key_hash)
        .join(hot_keys, "key_hash", "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("key_hash", "n_salts")
    )
    if strategy:
        replicated_right = replicated_right.hint(strategy)
    return salted_left.join(replicated_right, [*keys, "salt"], how).drop("salt")
