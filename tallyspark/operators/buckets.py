"""Parquet tables bucketed by key, so that joins on that key do not shuffle them."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyspark.workspace import qualify_path

# Small Parquet pages let selective key lookups skip most of each sorted file.
ROWS_PER_PAGE = 2_000


class BucketedTable(NamedTuple):
    """Layout of a bucketed Parquet directory, which writers and readers must agree on.

    Spark keeps bucketing metadata only in its catalog. Each operation temporarily registers the
    directory as an external table, so any session can open it without a persistent metastore.
    """

    path: str
    schema: str
    keys: Sequence[str]
    n_buckets: int

    @contextmanager
    def registered(self, spark: SparkSession) -> Iterator[str]:
        name = f"tallyspark_{uuid.uuid4().hex}"
        keys = ", ".join(self.keys)
        # The catalog would resolve a relative path against the warehouse directory.
        location = (
            qualify_path(spark, self.path).replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(f"""
            CREATE TABLE {name} ({self.schema}) USING parquet
            OPTIONS (parquet.page.row.count.limit {ROWS_PER_PAGE})
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS
            LOCATION '{location}'
            """)
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as one sorted file per bucket, matching schema columns by position."""
        df = df.toDF(*StructType.fromDDL(self.schema).names)
        with self.registered(df.sparkSession) as name:
            df.repartition(self.n_buckets, *self.keys).write.insertInto(name)

    def read(self, spark: SparkSession) -> DataFrame:
        with self.registered(spark) as name:
            return spark.table(name)
