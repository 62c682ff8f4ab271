"""Per-second running totals for time series too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame, sums: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative sums and maxima of ``df``, which must have one row per ``batch_time``.

    An unpartitioned window would sort all rows in one task. Instead, the window is partitioned by
    hour and combined with the totals of prior hours, computed over just one row per hour.
    """
    df = df.withColumn("hour", F.floor(F.unix_seconds("batch_time") / 3600))
    this_hour = Window.partitionBy("hour").orderBy("batch_time")
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = df.groupBy("hour").agg(
        *[
            F.sum(F.sum(name)).over(earlier_hours).alias(f"earlier_{name}")
            for name in sums
        ],
        *[
            F.max(F.max(name)).over(earlier_hours).alias(f"earlier_{name}")
            for name in maxima
        ],
    )
    totals = {
        name: F.sum(name).over(this_hour) + F.zeroifnull(f"earlier_{name}")
        for name in sums
    }
    totals |= {
        name: F.greatest(F.max(name).over(this_hour), f"earlier_{name}")
        for name in maxima
    }
    return (
        df.join(prior_totals, "hour", "left")
        .withColumns(totals)
        .select("batch_time", *totals)
    )


def find_threshold_time(counts: DataFrame, threshold: int) -> int | None:
    """Return the first ``batch_time`` at which the running sum of ``n`` reaches ``threshold``.

    The result is in epoch microseconds, or None if the threshold is never reached.
    """
    batch_counts = counts.groupBy("batch_time").agg(F.sum("n").alias("n"))
    reached_df = running_totals(batch_counts, sums=["n"]).filter(
        F.col("n") >= threshold
    )
    return reached_df.agg(F.min(F.unix_micros("batch_time"))).first()[0]
