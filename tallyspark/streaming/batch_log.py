"""Commit log for a feed's batches, with snapshot compaction to limit the number of files read.

Each batch first writes its part of every table under a new ``attempt`` ID. It is committed only
once the log has an entry with that ID, so partial output from a failed attempt is never read.

Every eight batches are compacted into a snapshot, every eight snapshots into a larger one, and so
on. Log entries are compacted along with the data. Each entry lists the parts covering all earlier
batches: at most 7 per octal digit of the batch count, or 63 after a year of one-second batches. A
job can therefore resume from the latest entry alone, found by binary search without listing the
log. Compacted parts are retained for concurrent readers and historical reads. The log supports
only a single writer.
"""

import bisect
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.upserts import aggregate_totals
from tallyspark.workspace import has_part_file

PARTS_PER_SNAPSHOT = 8
MAX_ENTRIES = 2**32

ENTRY_SCHEMA = """
    batch_id long, until long, attempt string, earlier array<string>, items_before long,
    port long, batch_time timestamp, n_items long, n_rows long
"""


class Table(NamedTuple):
    """A table's schema and the aggregate function used to merge each non-key column."""

    schema: str
    totals: Mapping[str, str]


class LogEntry(NamedTuple):
    """Commit record for micro-batch ``batch_id``, or its rows up to ``until`` (epoch micros)."""

    batch_id: int
    until: int | None
    attempt: str
    earlier: list[str]
    items_before: int
    items_after: int

    @property
    def parts(self) -> list[str]:
        return [*self.earlier, self.attempt]


class BatchLog:
    """Current state of the commit log in ``work_dir``, for one writer and any number of readers."""

    def __init__(
        self, spark: SparkSession, work_dir: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark = spark
        self.work_dir = work_dir
        self.tables = tables
        self.n_entries = bisect.bisect(
            range(MAX_ENTRIES),
            False,
            key=lambda n: not has_part_file(spark, self.entry_dir(n)),
        )
        self.last = None
        if self.n_entries:
            entry_df = spark.read.schema(ENTRY_SCHEMA).parquet(
                self.entry_dir(self.n_entries - 1)
            )
            self.last = self.last_entry_of(entry_df)

    @property
    def n_items(self) -> int:
        return self.last.items_after if self.last else 0

    @property
    def next_batch_id(self) -> int:
        """ID of the first micro-batch that is not fully committed."""
        return self.last.batch_id + (self.last.until is None) if self.last else 0

    def entry_dir(self, index: int) -> str:
        return f"{self.work_dir}/batches/entry={index}"

    def part_dir(self, table: str, part: str) -> str:
        if part.startswith("snapshot"):
            return f"{self.work_dir}/snapshots/{part}/{table}"
        if table == "batches":
            return self.entry_dir(int(part.split("-")[0]))
        return f"{self.work_dir}/{table}/attempt={part}"

    def new_attempt(self) -> str:
        return f"{self.n_entries}-{uuid.uuid4().hex}"

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``parts`` of a table without aggregating (default: all committed parts).

        The ``batches`` table is the log itself.
        """
        if parts is None:
            parts = self.last.parts if self.last else []
        schema = ENTRY_SCHEMA if table == "batches" else self.tables[table].schema
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[self.part_dir(table, part) for part in parts])

    def totals(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Return the result of ``read``, aggregated to one row per key."""
        return aggregate_totals(self.read(table, parts), self.tables[table].totals)

    @staticmethod
    def last_entry_of(entries: DataFrame) -> LogEntry | None:
        entry_index = F.split("attempt", "-")[0].cast("long")
        row = (
            entries.groupBy(*LogEntry._fields[:-1])
            .agg(F.max("items_before") + F.sum("n_items"))
            .orderBy(entry_index.desc())
            .first()
        )
        return row and LogEntry(*row)

    def entry_reaching(self, threshold: int | None) -> LogEntry | None:
        """Return the first entry whose running item count reaches ``threshold``, else the last."""
        if threshold is None or self.last is None or self.last.items_before < threshold:
            return self.last
        return self.last_entry_of(
            self.read("batches").filter(F.col("items_before") < threshold)
        )

    def snapshot_if_due(self) -> list[str]:
        """Run compaction if it is due, and return the parts covering all committed batches."""
        parts = self.last.parts if self.last else []
        n_to_merge = 1
        quotient = self.n_entries
        while quotient and quotient % PARTS_PER_SNAPSHOT == 0:
            n_to_merge = n_to_merge + PARTS_PER_SNAPSHOT - 1
            quotient = quotient // PARTS_PER_SNAPSHOT
        if n_to_merge == 1:
            return parts
        snapshot = f"snapshot-{self.new_attempt()}"
        to_merge = parts[-n_to_merge:]
        for table in self.tables:
            self.totals(table, to_merge).write.parquet(self.part_dir(table, snapshot))
        self.read("batches", to_merge).coalesce(1).write.parquet(
            self.part_dir("batches", snapshot)
        )
        return [*parts[:-n_to_merge], snapshot]

    def commit(
        self, attempt: str, batch_id: int, until: int | None, sizes: DataFrame
    ) -> dict:
        """Commit a batch with its ``sizes`` (``port``, ``batch_time``, ``n_items``, ``n_rows``).

        Returns a dict with the batch's total ``n_items`` and its latest ``time`` as a string.
        """
        if sizes.isEmpty():
            placeholder_row = sizes.sparkSession.range(1, numPartitions=1).drop("id")
            sizes = sizes.unionByName(placeholder_row, allowMissingColumns=True)
        prior_parts = self.snapshot_if_due()
        observation = Observation()
        # Write a single file so that the commit is atomic.
        (
            sizes.select(
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.lit(until).cast("long").alias("until"),
                F.lit(attempt).alias("attempt"),
                F.lit(prior_parts).cast("array<string>").alias("earlier"),
                F.lit(self.n_items).cast("long").alias("items_before"),
                F.col("port").cast("long"),
                "batch_time",
                *[
                    F.zeroifnull(name).cast("long").alias(name)
                    for name in ("n_items", "n_rows")
                ],
            )
            .coalesce(1)
            .observe(
                observation,
                F.sum("n_items").alias("n_items"),
                F.max("batch_time").cast("string").alias("time"),
            )
            .write.mode("append")
            .parquet(self.entry_dir(self.n_entries))
        )
        n_items = self.n_items + observation.get["n_items"]
        self.last = LogEntry(
            batch_id, until, attempt, prior_parts, self.n_items, n_items
        )
        self.n_entries += 1
        return observation.get
