"""Native Spark bucketing for Parquet directories that are not registered in a catalog.

Spark writes and recognises bucketed files only through a catalog table, so each bucketed read or
write registers a uniquely named external table and drops it afterwards, leaving the files intact.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelhouse.functions.sql import literal, join_column_names, quoted
from panelhouse.sources.files import NULL_PARTITION

BUCKETS = "spark.panelhouse.buckets"
"""Session config key: bucket count of newly loaded panels (0 for none). Size-based by default."""


def bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the configured bucket count, or derive one from the table size.

    The default is a power of two near the square root of the size in MB: 32 for 1 GB, 1,024 for
    1 TB. Each bucket is one join task and one file per month, so both scale with the table.
    """
    default_count = 1 << math.isqrt(n_bytes >> 20 or 1).bit_length() - 1
    return int(spark.conf.get(BUCKETS, str(default_count)))


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``n_buckets`` hash buckets on ``key``, with each file sorted by ``key``."""

    key: Sequence[str]
    n_buckets: int

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket, matching a bucketed scan."""
        return df.repartition(self.n_buckets, *self.key)

    def balanced(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Rebalance ``df`` by output file (partition and bucket) into evenly sized tasks."""
        bucket_expr = (
            f"pmod(hash({join_column_names(self.key)}), {self.n_buckets}) AS _bucket"
        )
        with_bucket_df = df.selectExpr("*", bucket_expr)
        return with_bucket_df.hint("rebalance", partition_by, "_bucket").drop("_bucket")

    def write(self, df: DataFrame, partition_by: str, location: str) -> None:
        """Write bucketed files to a new directory without a shuffle."""
        writer = df.write.partitionBy(partition_by).bucketBy(self.n_buckets, *self.key)
        with _temporary_table(df.sparkSession) as name:
            writer.sortBy(*self.key).saveAsTable(name, format="parquet", path=location)

    @contextmanager
    def scan(
        self,
        spark: SparkSession,
        schema: StructType,
        location: str,
        partition_dirs: Sequence[str],
    ) -> Iterator[DataFrame]:
        """Yield a bucketed scan of partitions under ``location``, valid within the context."""
        specs = [
            dict(level.split("=") for level in path.split("/"))
            for path in partition_dirs
        ]
        columns_ddl = ", ".join(
            f"{quoted(c.name)} {c.dataType.simpleString()}" for c in schema
        )
        with _temporary_table(spark) as name:
            spark.sql(f"""CREATE TABLE {name} ({columns_ddl}) USING parquet
                    PARTITIONED BY ({", ".join(f"{column} string" for column in specs[0])})
                    CLUSTERED BY ({join_column_names(self.key)}) INTO {self.n_buckets} BUCKETS
                    LOCATION {literal(location)}""")
            spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(map(_partition_clause, specs))}"
            )
            yield spark.table(name).drop(*specs[0])


def _partition_clause(spec: dict[str, str]) -> str:
    values = (None if value == NULL_PARTITION else value for value in spec.values())
    return f"PARTITION ({', '.join(f'{column} = {literal(v)}' for column, v in zip(spec, values))})"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"panelhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
