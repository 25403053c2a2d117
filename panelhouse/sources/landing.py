"""The Parquet landing zone: exchange responses, vendor deliveries and manually maintained lists."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from panelhouse.periods import UNBOUNDED_SPAN, DateSpan
from panelhouse.runtime import create_local_df
from panelhouse.sources.feeds import FEEDS
from panelhouse.sources.files import StorageDirectory
from panelhouse.sources.partitions import (
    PartitionFilter,
    get_date_partition_columns,
    list_matching_partitions,
)
from panelhouse.sources.tables import column_types, validate_schema

SCHEMAS = {
    "exchange_responses": {
        "resp_id": "bigint",
        "feed": "string",
        "list_id": "string",
        "trade_dt": "date",
        "page_no": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "lookup_responses": {
        "resp_id": "bigint",
        "feed": "string",
        "list_id": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "manual_holidays": {"h_day": "string", "note": "string"},
    "column_catalogue": {
        "table_name": "string",
        "column_name": "string",
        "to_add": "boolean",
    },
    "range_requests": {
        "req_id": "bigint",
        "lo": "string",
        "hi": "string",
        "lagged": "boolean",
        "freq": "string",
        "start_offset": "string",
        "sym_cd": "string",
    },
    **{feed.source: feed.schema for feed in FEEDS},
}

# Source that grows over time -> its event date column.
DATED_SOURCES = {
    "exchange_responses": "trade_dt",
    **{feed.source: "base_dt" for feed in FEEDS},
}


def get_arrival_column(name: str) -> str:
    """Return the name of a source's arrival timestamp column."""
    return "recv_ts" if "recv_ts" in SCHEMAS[name] else "fetched_at"


class LandingZone:
    """A directory containing each source as ``<name>.parquet``, either a file or a directory.

    A dated source may be partitioned by the columns defined in ``sources.partitions``; reads then
    list and open only the required partitions. If files land unpartitioned, ``plans.filing``
    maintains a partitioned copy in the ``filed`` directory, which is read instead.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, filed: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(landing_dir).rstrip("/")
        self.filed = filed and str(filed).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path that a source is read from."""
        base_dir = self.filed if self.filed and name in DATED_SOURCES else self.folder
        return f"{base_dir}/{name}.parquet"

    def size(self, name: str) -> int:
        """Return the total size of a source's landed files, in bytes."""
        return StorageDirectory(self.spark, f"{self.folder}/{name}.parquet").size()

    def read(
        self,
        name: str,
        as_of: date | None = None,
        dates: DateSpan | None = None,
        since: date | None = None,
        undated: bool = False,
    ) -> DataFrame:
        """Read a source with its declared schema, optionally filtered by arrival and event date.

        Keeps rows that arrived on or after ``since`` and before ``as_of``, and whose event date
        is within ``dates``. Set ``undated`` to also keep rows with a null event date.
        """
        arrivals = DateSpan(
            since or date.min, as_of - timedelta(days=1) if as_of else date.max
        )
        df = self._scan(
            name,
            PartitionFilter(dates or UNBOUNDED_SPAN, arrivals, undated or not dates),
        )
        predicates = [
            f"{get_arrival_column(name)} {operator} TIMESTAMP_NTZ'{day.isoformat()}'"
            for operator, day in (("<", as_of), (">=", since))
            if day
        ]
        if dates:
            in_range = dates.covers(DATED_SOURCES[name])
            predicates.append(
                f"({in_range} OR {DATED_SOURCES[name]} IS NULL)"
                if undated
                else in_range
            )
        return df.filter(" AND ".join(predicates)) if predicates else df

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read a source's landed files as a stream, passing ``options`` to Spark's file source."""
        source_path = f"{name}.parquet"
        if StorageDirectory(self.spark, self.folder).is_file(source_path):
            # The file source rejects a path to a single file, but accepts a glob that matches it.
            source_path = f"{{{source_path}}}"
        reader = self.spark.readStream.schema(_schema_ddl(name)).options(
            **(options or {})
        )
        return reader.parquet(f"{self.folder}/{source_path}").selectExpr(*SCHEMAS[name])

    def check_schema(self, name: str) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type.

        Reading with the declared schema would silently fill a missing column with nulls.
        """
        actual = column_types(
            self.spark.read.parquet(f"{self.folder}/{name}.parquet").schema
        )
        expected = SCHEMAS[name]
        validate_schema(
            name, expected, {c: dtype for c, dtype in actual.items() if c in expected}
        )

    def _scan(self, name: str, partition_filter: PartitionFilter) -> DataFrame:
        reader = self.spark.read.schema(_schema_ddl(name))
        source = StorageDirectory(self.spark, self.path(name))
        if name in DATED_SOURCES and (
            partition_columns := get_date_partition_columns(source)
        ):
            if paths := list_matching_partitions(
                source, partition_columns, partition_filter
            ):
                df = reader.option("basePath", source.location).parquet(*paths)
                return df.selectExpr(*SCHEMAS[name])
            return create_local_df(self.spark, _schema_ddl(name), [])
        return reader.parquet(source.location).selectExpr(*SCHEMAS[name])


def _schema_ddl(name: str) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
