"""Partition landed responses and deliveries by date so downstream jobs can prune partitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, spark_partition_id

from panelhouse.operators.panels import union_with_table_name
from panelhouse.runtime import run_concurrently
from panelhouse.sources.landing import (
    DATED_SOURCES,
    SCHEMAS,
    LandingZone,
    get_arrival_column,
)

# Partition granularity -> length of the yyyy-MM-dd prefix used as the partition value.
DATE_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
_PARTITION_COLUMNS = ("base_period", "recv_period")


def file_landing(
    landing: LandingZone,
    date_unit: str = "month",
    arrival_unit: str = "month",
    max_files: int = 1000,
    min_file_rows: int = 10_000,
) -> None:
    """Incrementally copy newly landed data into the landing zone's partitioned ``filed`` folder.

    Rows are partitioned by business period and then by arrival period. Deliveries are sorted by
    vendor code and written with a Bloom filter on it, so a lookup of a few symbols skips nearly
    all row groups. Rows are copied unchanged, and the source files are left in place.

    Each task writes the rows it reads. A batch is shuffled first only if the output files would
    otherwise average fewer than ``min_file_rows`` rows.

    The streaming checkpoint tracks processed files. An interruption can cause one batch of up to
    ``max_files`` files to be written twice; as with any duplicate landed rows, this affects only
    duplicate counts.
    """
    if landing.filed is None:
        raise ValueError("the landing has no folder to file into")

    def partition_source(name: str) -> None:
        sort_cols = [
            c for c in ("vendor_cd", DATED_SOURCES[name]) if c in SCHEMAS[name]
        ]

        def write_batch(batch_df: DataFrame, _: int) -> None:
            df = batch_df.selectExpr(
                "*", *_partition_exprs(name, date_unit, arrival_unit)
            )
            if _estimate_rows_per_file(df) < min_file_rows:
                df = df.hint("rebalance", *_PARTITION_COLUMNS)
            df = df.sortWithinPartitions(*_PARTITION_COLUMNS, *sort_cols)
            writer = df.write.option("parquet.bloom.filter.enabled#vendor_cd", "true")
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
            writer.parquet(landing.path(name), "append", list(_PARTITION_COLUMNS))

        stream = landing.stream(
            name, {"maxFilesPerTrigger": str(max_files)}
        ).writeStream
        stream = stream.option("checkpointLocation", f"{landing.filed}/progress/{name}")
        stream.foreachBatch(write_batch).trigger(
            availableNow=True
        ).start().awaitTermination()

    run_concurrently(
        landing.spark, [partial(partition_source, name) for name in DATED_SOURCES]
    )


def profile_landing(landing: LandingZone) -> DataFrame:
    """Count each dated source's rows by business month and arrival month to show arrival lag."""

    def profile_source(name: str) -> DataFrame:
        month_cols = map(F.expr, _partition_exprs(name, "month", "month"))
        return landing.read(name).groupBy(*month_cols).agg(F.expr("count(*) AS n_rows"))

    return union_with_table_name({name: profile_source(name) for name in DATED_SOURCES})


def _estimate_rows_per_file(df: DataFrame) -> float:
    """Estimate the average rows per file, assuming one file per task and output partition."""
    counts_df = df.groupBy(spark_partition_id(), *_PARTITION_COLUMNS).count()
    return counts_df.agg(avg("count")).first()[0] or 0


def _partition_exprs(name: str, date_unit: str, arrival_unit: str) -> list[str]:
    date_exprs = (DATED_SOURCES[name], f"date({get_arrival_column(name)})")
    return [
        f"left(string({expr}), {DATE_PREFIX_LENGTHS[unit]}) AS {column}"
        for expr, unit, column in zip(
            date_exprs, (date_unit, arrival_unit), _PARTITION_COLUMNS
        )
    ]
